"""Column-level building blocks: text cleanup, date parsing, quantities with a unit."""
