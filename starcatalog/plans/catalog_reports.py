"""Reports over the catalog star schema: quality audits, summary figures, dashboard data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcatalog.operators.cleaning import fill_nulls
from starcatalog.operators.reports import (
    column_profile,
    distinct_titles,
    mention_counts,
    null_counts,
    peak,
    row_counts,
    top_k,
)
from starcatalog.plans.catalog import (
    MOVIE,
    ORDER_COL,
    RAW_COLUMNS,
    SENTINEL_COLUMNS,
    TV_SHOW,
    TABLE_NAMES,
    UNKNOWN,
    StarSchema,
    FILL_DEFAULTS,
    country_tokens,
    filled_titles,
    genre_tokens,
    kept_titles,
    raw_records,
)


def raw_profile(raw: DataFrame) -> DataFrame:
    return column_profile(raw)


def preview_head(raw: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` raw records in file order (a top-n, not a global sort)."""
    return raw_records(raw).orderBy(ORDER_COL).limit(n)


def dedup_audit(raw: DataFrame) -> DataFrame:
    """Records removed by keep-first and titles remaining, in one pass over the key counts."""
    per_key = raw.groupBy("show_id").agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        (F.sum("c") - F.count(F.lit(1))).cast("long").alias("removed"),
        F.count(F.lit(1)).cast("long").alias("remaining"),
    )


def duplicate_keys_report(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once: copies, first position and number of distinct versions.

    A version is the content of all columns but the position. Rows are first grouped by key and
    content, which merges the identical copies of a hot key before they travel.
    """
    content = [c for c in RAW_COLUMNS if c not in (ORDER_COL, "show_id")]
    per_version = raw.groupBy("show_id", *content).agg(
        F.count(F.lit(1)).alias("_c"), F.min(ORDER_COL).alias("_first")
    )
    per_key = per_version.groupBy("show_id").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.min("_first").cast("long").alias("first_row_pos"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
    )
    return per_key.where(F.col("n_rows") > 1)


def null_profile(raw: DataFrame) -> DataFrame:
    return null_counts(kept_titles(raw), RAW_COLUMNS)


def null_fill_audit(raw: DataFrame) -> DataFrame:
    """Nulls before and after the default fill, one pass over both versions of each column."""
    kept = kept_titles(raw)
    before = kept.select(*SENTINEL_COLUMNS, *[F.col(c).alias(f"_before_{c}") for c in SENTINEL_COLUMNS])
    filled = fill_nulls(before, {c: FILL_DEFAULTS[c] for c in SENTINEL_COLUMNS})
    wide = filled.agg(
        *[F.count_if(F.col(f"_before_{c}").isNull()).cast("long").alias(f"b_{c}") for c in SENTINEL_COLUMNS],
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"a_{c}") for c in SENTINEL_COLUMNS],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("nulls_before"), F.col(f"a_{c}").alias("nulls_after"))
                for c in SENTINEL_COLUMNS
            ]
        )
    )
    return wide.select(rows)


def date_parse_audit(clean: DataFrame) -> DataFrame:
    d = F.col("date_added_clean")
    return clean.agg(
        F.count(d).cast("long").alias("parsed"), F.count_if(d.isNull()).cast("long").alias("invalid")
    )


def duration_coverage(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count_if((F.col("type") == MOVIE) & F.col("duracao_minutos").isNotNull()).cast("long").alias("movies_with_minutes"),
        F.count_if((F.col("type") == TV_SHOW) & F.col("numero_temporadas").isNotNull()).cast("long").alias("shows_with_seasons"),
    )


def load_manifest(star: StarSchema) -> DataFrame:
    """Rows of the nine tables. Every title has one fact row and every mention one bridge row,
    so these are counted without looking keys up."""
    counted = {
        "fato_titulos": star.clean, "fato_titulo_genero": star.genre_mentions,
        "fato_titulo_pais": star.country_mentions, "fato_titulo_elenco": star.cast_mentions,
    }
    return row_counts({name: counted[name] if name in counted else getattr(star, name) for name in TABLE_NAMES})


def total_titles(star: StarSchema) -> DataFrame:
    return star.clean.agg(F.count(F.lit(1)).cast("long").alias("total"))


def _title_figures(clean: DataFrame) -> list:
    is_movie = F.col("type") == MOVIE
    mean = F.avg(F.when(is_movie, F.col("duracao_minutos")))
    return [
        F.count(F.lit(1)).cast("long").alias("total_titles"),
        F.count_if(is_movie).cast("long").alias("movies"),
        F.count_if(F.col("type") == TV_SHOW).cast("long").alias("shows"),
        F.min("release_year").cast("long").alias("min_year"),
        F.max("release_year").cast("long").alias("max_year"),
        mean.alias("mean_minutes"),
    ]


def movie_show_counts(clean: DataFrame) -> DataFrame:
    return clean.agg(*_title_figures(clean)).select("movies", "shows")


def release_year_range(clean: DataFrame) -> DataFrame:
    return clean.agg(*_title_figures(clean)).select("min_year", "max_year")


def avg_movie_minutes(clean: DataFrame) -> DataFrame:
    """Mean film length, and the whole number a report prints (halves to even)."""
    return clean.agg(*_title_figures(clean)).select(
        F.col("mean_minutes").cast("double").alias("mean_minutes"),
        F.bround("mean_minutes", 0).cast("long").alias("avg_minutes"),
    )


def dimension_cardinalities(star: StarSchema) -> DataFrame:
    return row_counts(
        {"dim_tempo": star.dim_tempo, "dim_genero": star.dim_genero, "dim_pais": star.dim_pais, "dim_elenco": star.dim_elenco},
        name_col="dimension",
        count_col="members",
    )


def catalog_summary(star: StarSchema) -> DataFrame:
    """The one-row report: title figures in one aggregate, crossed with three one-row counts."""
    titles = star.clean.agg(*_title_figures(star.clean)).select(
        "total_titles", "movies", "shows", "min_year", "max_year",
        F.bround("mean_minutes", 0).cast("long").alias("avg_movie_minutes"),
    )
    return (
        titles.crossJoin(_one_count(star.dim_pais, "n_countries"))
        .crossJoin(_one_count(star.dim_genero, "n_genres"))
        .crossJoin(_one_count(star.dim_elenco, "n_actors"))
    )


def _one_count(df: DataFrame, name: str) -> DataFrame:
    """A one-row count; crossing one-row tables is a cheap broadcast, not a product of data."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def releases_by_year(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def peak_release_year(fact: DataFrame) -> DataFrame:
    return peak(releases_by_year(fact), "release_year")


def type_distribution(clean: DataFrame) -> DataFrame:
    """Count and share of each type; the share's denominator is the typed titles."""
    counted = clean.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counted.select("type", "n", (F.col("n") / total).cast("double").alias("share"))


def top_genres(star: StarSchema) -> DataFrame:
    """Ten most mentioned genres. Every token has a member, so counting the mentions directly
    equals counting bridge rows joined to the dimension, without the join."""
    return top_k(mention_counts(star.genre_mentions, "genero"), "genero")


def top_countries(star: StarSchema) -> DataFrame:
    return top_k(mention_counts(star.country_mentions, "pais"), "pais")


def genre_distribution(star: StarSchema) -> DataFrame:
    return distinct_titles(star.genre_mentions, "genero")


def country_distribution(star: StarSchema) -> DataFrame:
    return distinct_titles(star.country_mentions, "pais")


def attach_date_key(star: StarSchema) -> DataFrame:
    """Each fact row's ``id_tempo``, by a left join of its date added on the date dimension."""
    return star.fato_titulos.join(
        star.dim_tempo.select(F.col("data").alias("data_adicao"), "id_tempo"), "data_adicao", "left"
    ).select("show_id", "id_tempo")


def releases_by_year_and_type(clean: DataFrame) -> DataFrame:
    """Titles per (release year, type)."""
    known = clean.where(F.col("release_year").isNotNull() & F.col("type").isNotNull())
    return known.groupBy(F.col("release_year").cast("long").alias("release_year"), "type").agg(F.count(F.lit(1)).cast("long").alias("n"))


def additions_by_month(fact: DataFrame) -> DataFrame:
    """Titles added per calendar month and the running total up to each month.

    The running sum is a window over the per-month counts, a calendar-bounded table (twelve
    rows per year), never over titles.
    """
    per_month = (
        fact.where(F.col("ano_adicao").isNotNull())
        .groupBy("ano_adicao", "mes_adicao", "nome_mes")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.orderBy("ano_adicao", "mes_adicao").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        F.col("ano_adicao").cast("long"),
        F.col("mes_adicao").cast("long"),
        "nome_mes",
        F.col("n").cast("long"),
        F.sum("n").over(running).cast("long").alias("cumulative"),
    )


def genre_country_matrix(star: StarSchema) -> DataFrame:
    """Distinct titles per (genre, country) pair that occur together on a title.

    A title's own genres are paired with its own countries before any shuffle, so the result
    grows with the cells' token counts, never as a product of groups.
    """
    genres, countries = F.array_distinct(genre_tokens()), F.array_distinct(country_tokens())
    pairs = star.clean.where(F.col("show_id").isNotNull()).select(F.explode(genres).alias("genero"), countries.alias("_countries"))
    return pairs.select("genero", F.explode("_countries").alias("pais")).groupBy("genero", "pais").agg(F.count(F.lit(1)).cast("long").alias("n"))


FILTERS = ["type", "release_year", "genero", "pais"]


def dashboard_cube(clean: DataFrame) -> DataFrame:
    """Titles for every choice of the dashboard's filters, so that it needs no query of its own.

    Each title gives one row per combination of its own values, with each filter used or not.
    Its repeated genres and countries count once. The rows are counted before they travel.
    """

    def choices(values: Column) -> Column:
        used = F.transform(values, lambda v: F.struct(F.lit(True).alias("used"), v.alias("value")))
        unused = F.array(F.struct(F.lit(False).alias("used"), F.try_element_at(F.slice(values, 1, 0), F.lit(1)).alias("value")))
        return F.concat(unused, used)

    values = {
        "type": F.array_compact(F.array("type")), "release_year": F.array_compact(F.array(F.col("release_year").cast("long"))),
        "genero": F.array_distinct(genre_tokens()), "pais": F.array_distinct(country_tokens()),
    }
    rows = clean.select(*(F.coalesce(values[f], F.array().cast("array<long>" if f == "release_year" else "array<string>")).alias(f) for f in FILTERS))
    for name in FILTERS:
        rows = rows.withColumn(name, F.explode(choices(F.col(name))))
    names = F.concat_ws("+", *(F.when(F.col(f)["used"], F.lit(f)) for f in FILTERS))
    rows = rows.select(names.alias("filters"), *(F.col(f)["value"].alias(f) for f in FILTERS))
    return rows.groupBy("filters", *FILTERS).agg(F.count(F.lit(1)).cast("long").alias("n"))


def top_actors(star: StarSchema) -> DataFrame:
    """Ten actors with the most bridge rows; every token has a member, so mentions count."""
    return top_k(mention_counts(star.cast_mentions, "ator"), "ator")


def top_directors(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` director cells credited on the most titles. A cell is kept whole, as the
    load keeps it (a co-directed title counts once for its full cell); the unknown
    placeholder is not a director and is left out. The count is a partial-aggregated
    shuffle on the cell; the top-k never sorts the counts globally."""
    credited = fact.where(F.col("director").isNotNull() & (F.col("director") != F.lit(UNKNOWN)))
    return top_k(mention_counts(credited, "director"), "director", k=k)


def top_genres_per_country(matrix: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` genres with the most titles in each country. The window partitions by
    country over the pair counts, so a partition holds at most one row per genre."""
    ranked = matrix.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("pais").orderBy(F.col("n").desc(), F.col("genero").asc())),
    )
    return ranked.where(F.col("rank") <= k).select("pais", F.col("rank").cast("long"), "genero", "n")


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Titles per cleaned age rating and content type (the unknown placeholder included, as
    the load fills it), for the age-rating mix of films and series."""
    return clean.groupBy("rating", "type").agg(F.count(F.lit(1)).cast("long").alias("n"))


def catalog_tenure_by_type(clean: DataFrame) -> DataFrame:
    """Count, shortest, longest and mean catalog tenure in days per content type."""
    days = F.col("dias_no_catalogo")
    return clean.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(days).cast("long").alias("n_dated"), F.min(days).cast("long").alias("min_days"),
        F.max(days).cast("long").alias("max_days"), F.avg(days).cast("double").alias("mean_days"),
    )


def quality_audit_report(raw: DataFrame, star: StarSchema) -> DataFrame:
    """Named load metrics. Each group of figures is one aggregate over its table; the one-row
    results are crossed (a product of single rows) and turned into (metric, value) rows."""
    keys = dedup_audit(raw).select(
        (F.col("removed") + F.col("remaining")).alias("raw_rows"),
        F.col("removed").alias("duplicates_removed"),
        F.col("remaining").alias("kept_titles"),
    )
    d = F.col("date_added_clean")
    clean = star.clean.agg(
        F.count(d).alias("dates_parsed"),
        F.count_if(d.isNull()).alias("dates_invalid"),
        F.count_if((F.col("type") == MOVIE) & F.col("duracao_minutos").isNotNull()).alias("movies_with_minutes"),
        F.count_if((F.col("type") == TV_SHOW) & F.col("numero_temporadas").isNotNull()).alias("shows_with_seasons"),
        F.count_if(F.col("type").isNull()).alias("null_type"),
        F.count_if(F.col("listed_in").isNull()).alias("null_listed_in"),
    )
    wide = (
        keys.crossJoin(clean)
        .crossJoin(_one_count(star.genre_mentions, "genre_mentions"))
        .crossJoin(_one_count(star.country_mentions, "country_mentions"))
        .crossJoin(_one_count(star.cast_mentions, "cast_mentions"))
    )
    wide = wide.select(*[F.col(c).cast("long") for c in wide.columns])
    return wide.unpivot([], wide.columns, "metric", "value")


# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is five sigma.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error 1 / 10000.
QUANTILE_ACCURACY = 10000
MINUTE_QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_dimension_cardinalities(star: StarSchema) -> DataFrame:
    """Estimated distinct genres, countries and actors from the mention tokens, one
    HyperLogLog++ sketch per dimension merged across partitions."""
    parts = [
        mentions.agg(F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("double").alias("members_estimate"))
        .select(F.lit(name).alias("dimension"), "members_estimate")
        for name, mentions, value in (
            ("dim_genero", star.genre_mentions, "genero"),
            ("dim_pais", star.country_mentions, "pais"),
            ("dim_elenco", star.cast_mentions, "ator"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_top_actors(star: StarSchema, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned actors with their counts.

    A bounded sketch loses actors when many are about equally frequent. Counts per actor,
    summed before the shuffle, are exact and cost one row per actor and task.
    """
    return top_k(mention_counts(star.cast_mentions, "ator"), "ator", k=k).select("ator", F.col("n").alias("n_estimate"))


def approx_movie_minutes_quantiles(clean: DataFrame) -> DataFrame:
    """Quartiles and the 90th percentile of film length from a mergeable quantile sketch;
    each returned value is one of the data values."""
    minutes = clean.where((F.col("type") == MOVIE) & F.col("duracao_minutos").isNotNull())
    q = minutes.agg(
        F.percentile_approx("duracao_minutos", MINUTE_QUANTILES, QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("_m"),
    )
    qs = F.array(*[F.lit(x) for x in MINUTE_QUANTILES])
    return (
        q.where(F.col("_m") > 0)
        .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("minutes"))))
        .select(F.col("q").cast("double"), F.col("minutes").cast("long"))
    )
