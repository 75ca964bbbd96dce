"""The title catalog: from raw records to the nine-table star schema.

Step order matters and follows the load: keep the first record per ``show_id``, fill
defaults, strip and re-case text, parse the date and derive from it, split the duration,
then build dimensions and bridges. A discarded duplicate therefore adds no dimension member.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcatalog.functions.dates import (
    as_of_column,
    days_between,
    month_name,
    month_of,
    parse_long_date,
    year_of,
)
from starcatalog.functions.quantities import MINUTES_UNIT, SEASONS_UNIT, count_for_type
from starcatalog.operators.cleaning import (
    drop_nulls,
    fill_nulls,
    keep_first,
    strip_columns,
    title_case_column,
    upper_case_column,
)
from starcatalog.operators.dimensional import (
    explode_clean_tokens,
    explode_tokens,
    first_seen_keys,
    list_tokens,
    lookup_key,
    sorted_keys,
)
from starcatalog.workspace import stored

# Columns of one raw catalog record, in export order.
RECORD_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
ORDER_COL = "row_pos"
RAW_COLUMNS = [ORDER_COL, *RECORD_COLUMNS]

# Placeholder for an unknown value ("unknown" in Portuguese), and the columns that get it.
UNKNOWN = "Desconhecido"
FILL_DEFAULTS = {
    "director": UNKNOWN,
    "cast": UNKNOWN,
    "country": UNKNOWN,
    "date_added": UNKNOWN,
    "rating": UNKNOWN,
    "duration": UNKNOWN,
    "description": "",
}
SENTINEL_COLUMNS = ["director", "cast", "country", "date_added", "rating", "duration"]
STRIP_COLUMNS = ["type", "title", "director", "country", "rating", "listed_in"]

MOVIE = "Movie"
TV_SHOW = "Tv Show"

FACT_COLUMNS = [
    "show_id", "id_tipo", "title", "director", "country", "data_adicao", "ano_adicao",
    "mes_adicao", "nome_mes", "dias_no_catalogo", "release_year", "rating",
    "duracao_minutos", "numero_temporadas", "description",
]

# Names of the nine tables, in load order.
TABLE_NAMES = [
    "fato_titulos", "fato_titulo_genero", "fato_titulo_pais", "fato_titulo_elenco",
    "dim_tipo", "dim_genero", "dim_pais", "dim_elenco", "dim_tempo",
]


def raw_records(df: DataFrame) -> DataFrame:
    """The raw layer with its columns bound by name, in export order."""
    return df.select(*RAW_COLUMNS)


def kept_titles(raw: DataFrame) -> DataFrame:
    """First record per ``show_id`` (exact text, nulls one group), before any cleaning."""
    return keep_first(raw_records(raw), "show_id", ORDER_COL)


def filled_titles(kept: DataFrame) -> DataFrame:
    """Kept titles with the unknown placeholder in six columns and empty text in description."""
    return fill_nulls(kept, FILL_DEFAULTS)


def standardized_titles(filled: DataFrame) -> DataFrame:
    """Strip six text columns, title-case the type and upper-case the rating."""
    out = strip_columns(filled, STRIP_COLUMNS)
    return upper_case_column(title_case_column(out, "type"), "rating")


def with_date_added(df: DataFrame, as_of: Column) -> DataFrame:
    d = F.col("date_added_clean")
    return df.withColumn("date_added_clean", parse_long_date("date_added")).withColumns(
        {
            "ano_adicao": year_of(d),
            "mes_adicao": month_of(d),
            "nome_mes": month_name(d),
            "dias_no_catalogo": days_between(as_of, d),
        }
    )


def with_durations(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "duracao_minutos": count_for_type("duration", "type", MOVIE, MINUTES_UNIT),
            "numero_temporadas": count_for_type("duration", "type", TV_SHOW, SEASONS_UNIT),
        }
    )


def clean_titles(raw: DataFrame, as_of: str | dt.date | Column | None = None) -> DataFrame:
    """One cleaned row per kept title, with ``row_pos`` and every derived column."""
    return cleaned(kept_titles(raw), as_of)


def cleaned(titles: DataFrame, as_of: str | dt.date | Column | None = None) -> DataFrame:
    """Titles with one row per key, cleaned, with every derived column.

    ``cast``, ``date_added``, ``duration`` and ``description`` stay as filled (not stripped).
    """
    std = standardized_titles(filled_titles(titles))
    return with_durations(with_date_added(std, as_of_column(as_of)))


def dim_type(clean: DataFrame) -> DataFrame:
    """dim_tipo: distinct non-null cleaned types, numbered by first appearance."""
    types = drop_nulls(clean.select(ORDER_COL, "type"), "type")
    return first_seen_keys(types, "type", "id_tipo", order_cols=(ORDER_COL,))


def with_type_key(clean: DataFrame, dim_tipo: DataFrame) -> DataFrame:
    """Left lookup of ``id_tipo``; a null type gets a null key and no title is lost."""
    return lookup_key(clean, dim_tipo, "type", "id_tipo", how="left")


def fact_titles(clean: DataFrame, dim_tipo: DataFrame) -> DataFrame:
    """fato_titulos: the fifteen fact columns, one row per kept title."""
    return with_type_key(clean, dim_tipo).select(
        *[F.col("date_added_clean").alias("data_adicao") if c == "data_adicao" else F.col(c) for c in FACT_COLUMNS]
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """dim_tempo: distinct parsed dates, ascending, with year, month and month name.

    Many titles share a date text, so each distinct text is parsed, not the text of each title. The
    count leaves out texts without a date; a plain filter would be moved to the titles, and parse them.
    """
    parsed = clean.select("date_added").distinct().select(parse_long_date("date_added").alias("data"))
    dates = parsed.groupBy("data").agg(F.count("data").alias("n")).where("n > 0").select(
        "data",
        year_of("data").alias("ano_adicao"),
        month_of("data").alias("mes_adicao"),
        month_name("data").alias("nome_mes"),
    )
    return sorted_keys(dates, "data", "id_tempo")


def genre_tokens() -> Column:
    """The genres of a cleaned title as an array, for work within a title."""
    return list_tokens("listed_in")


def country_tokens() -> Column:
    """The known countries of a cleaned title as an array."""
    return F.filter(list_tokens("country"), lambda t: t != UNKNOWN)


def genre_mentions(clean: DataFrame) -> DataFrame:
    """One row per genre token of listed_in, no sentinel filter."""
    return explode_tokens(clean, ["show_id", ORDER_COL], "listed_in", "genero")


def country_mentions(clean: DataFrame) -> DataFrame:
    """One row per known country token; the unknown placeholder is dropped."""
    return explode_tokens(clean, ["show_id", ORDER_COL], "country", "pais", drop_token=UNKNOWN)


def clean_country_mentions(clean: DataFrame) -> DataFrame:
    """Opt-in forgiving country split: any comma, no empties, no placeholder, no repeats."""
    return explode_clean_tokens(clean, ["show_id", ORDER_COL], "country", "pais", drop_token=UNKNOWN)


def cast_mentions(clean: DataFrame) -> DataFrame:
    """One row per known actor token of the (unstripped) cast cell."""
    return explode_tokens(clean, ["show_id", ORDER_COL], "cast", "ator", drop_token=UNKNOWN)


def dim_from_mentions(mentions: DataFrame, value_col: str, key_col: str) -> DataFrame:
    return first_seen_keys(mentions, value_col, key_col, order_cols=(ORDER_COL, "pos")).select(key_col, value_col)


def bridge(mentions: DataFrame, dim: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Swap each token for its dimension key; one bridge row per mention, repeats kept."""
    return lookup_key(mentions, dim, value_col, key_col).select("show_id", key_col)


class StarSchema:
    """The nine tables of the catalog star schema over one cleaned title table.

    Each table is planned when it is first asked for. Dimensions are stored before titles and
    mentions look their keys up, so they are numbered once. The planner then also knows their size
    and need not shuffle the rows by a type, genre or country that most of them may share.
    """

    def __init__(self, clean: DataFrame):
        self.clean = clean

    @cached_property
    def genre_mentions(self) -> DataFrame:
        return genre_mentions(self.clean)

    @cached_property
    def country_mentions(self) -> DataFrame:
        return country_mentions(self.clean)

    @cached_property
    def cast_mentions(self) -> DataFrame:
        return cast_mentions(self.clean)

    @cached_property
    def dim_tipo(self) -> DataFrame:
        return stored(dim_type(self.clean), "dim_tipo")

    @cached_property
    def dim_genero(self) -> DataFrame:
        return stored(dim_from_mentions(self.genre_mentions, "genero", "id_genero"), "dim_genero")

    @cached_property
    def dim_pais(self) -> DataFrame:
        return stored(dim_from_mentions(self.country_mentions, "pais", "id_pais"), "dim_pais")

    @cached_property
    def dim_elenco(self) -> DataFrame:
        return stored(dim_from_mentions(self.cast_mentions, "ator", "id_ator"), "dim_elenco")

    @cached_property
    def dim_tempo(self) -> DataFrame:
        return dim_date(self.clean)

    @cached_property
    def fato_titulos(self) -> DataFrame:
        return fact_titles(self.clean, self.dim_tipo)

    @cached_property
    def fato_titulo_genero(self) -> DataFrame:
        return bridge(self.genre_mentions, self.dim_genero, "genero", "id_genero")

    @cached_property
    def fato_titulo_pais(self) -> DataFrame:
        return bridge(self.country_mentions, self.dim_pais, "pais", "id_pais")

    @cached_property
    def fato_titulo_elenco(self) -> DataFrame:
        return bridge(self.cast_mentions, self.dim_elenco, "ator", "id_ator")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def build_star_schema(raw: DataFrame, as_of: str | dt.date | Column | None = None) -> StarSchema:
    return StarSchema(clean_titles(raw, as_of))


def denormalized_titles(star: StarSchema) -> DataFrame:
    """One row per fact row with the dimension names its bridge rows reach, in cell order.

    Each mention is swapped for its key and the key for its member's name, so a wrong or missing
    key shows. A title's lists are bounded by the tokens of its own cells, so collecting them
    never gathers an unbounded group.
    """

    def names(mentions: DataFrame, dim: DataFrame, value_col: str, key_col: str, out: str) -> DataFrame:
        keyed = lookup_key(mentions, dim, value_col, key_col).select(ORDER_COL, "pos", key_col)
        reached = keyed.join(dim, key_col).select(ORDER_COL, F.struct("pos", value_col).alias("_name"))
        in_order = F.transform(F.array_sort(F.collect_list("_name")), lambda s: s[value_col])
        return reached.groupBy(ORDER_COL).agg(in_order.alias(out))

    out = with_type_key(star.clean, star.dim_tipo).withColumn("data_adicao", F.col("date_added_clean"))
    for mentions, dim, value_col, key_col, name in (
        (star.genre_mentions, star.dim_genero, "genero", "id_genero", "generos"),
        (star.country_mentions, star.dim_pais, "pais", "id_pais", "paises"),
        (star.cast_mentions, star.dim_elenco, "ator", "id_ator", "atores"),
    ):
        out = out.join(names(mentions, dim, value_col, key_col, name), ORDER_COL, "left")
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast("array<string>")))
    return out


STAR_COLUMNS = ["show_id", "id_tipo", "data_adicao", "generos", "paises", "atores"]
