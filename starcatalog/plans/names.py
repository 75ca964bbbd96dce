"""Genres, countries and actors under uniform names.

An export spells one country in several ways: in upper case, with a comma at its end, with two
spaces. Here spellings that differ only in case and white space are one member, which goes by the
spelling used most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcatalog.functions.text import single_spaced
from starcatalog.operators.dimensional import first_seen_keys
from starcatalog.plans.catalog import ORDER_COL, UNKNOWN
from starcatalog.workspace import stored

# The lists of a title, and what their members are called.
ATTRIBUTES = {"genero": "listed_in", "pais": "country", "elenco": "cast"}


def name_mentions(titles: DataFrame, column: str) -> DataFrame:
    """(row_pos, show_id, pos, nome, member) for every name in a list cell.

    Any comma separates. Empty and unknown names are dropped. ``member`` is the name in lower case.
    """
    names = F.transform(F.split(column, ","), single_spaced)
    found = stored(titles.select(ORDER_COL, "show_id", F.posexplode(names).alias("pos", "nome")), f"names-in-{column}")
    return found.withColumn("member", F.lower("nome")).where(~F.col("member").isin("", UNKNOWN.lower()))


def uniform_dimension(mentions: DataFrame) -> DataFrame:
    """(id, member, nome): members by first appearance, each with its most frequent spelling.

    Of equally frequent spellings the first by code point is taken.
    """
    spellings = mentions.groupBy("member", "nome").agg(F.count(F.lit(1)).alias("n"))
    elected = spellings.groupBy("member").agg(F.min(F.struct(-F.col("n"), F.col("nome").alias("nome"))).alias("best"))
    return first_seen_keys(mentions, "member", "id").join(elected, "member").select("id", "member", F.col("best.nome").alias("nome"))


def uniform_bridge(mentions: DataFrame, dim: DataFrame) -> DataFrame:
    """(show_id, id, nome): one row per title and member that it names."""
    named = mentions.select(ORDER_COL, "show_id", "member").distinct()
    return named.join(dim, "member").select("show_id", "id", "nome")


def uniform_mentions(titles: DataFrame) -> DataFrame:
    """(atributo, show_id, id, nome) over the genres, countries and actors of all titles."""

    def bridge(attribute: str, column: str) -> DataFrame:
        mentions = name_mentions(titles, column)
        dim = stored(uniform_dimension(mentions), f"uniform-{attribute}")
        return uniform_bridge(mentions, dim).select(F.lit(attribute).alias("atributo"), "show_id", "id", "nome")

    return reduce(DataFrame.unionByName, (bridge(*item) for item in ATTRIBUTES.items()))
