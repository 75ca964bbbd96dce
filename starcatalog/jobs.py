"""Runnable jobs: each takes a SparkSession and the folder holding the catalog tables.

The folder holds ``catalog_rows.parquet`` (the raw layer), ``catalog_exports.parquet`` (raw CSV
export files) and ``catalog_changes.parquet`` (the change feed). Each job returns a DataFrame. Loads
write their tables when they are called, and many jobs store small intermediate tables.

The reference date for catalog tenure is the ``as_of`` argument; when it is not given, the
session setting ``starcatalog.as_of`` (an ISO date) pins it, else the run's current date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.plans import catalog as cat
from starcatalog.plans import changes as chg
from starcatalog.plans import catalog_reports as rep
from starcatalog.plans import history
from starcatalog.plans import load
from starcatalog.plans import names
from starcatalog.plans import similar
from starcatalog.plans import title_table
from starcatalog.plans import turnover
from starcatalog.plans import versions
from starcatalog.plans import works
from starcatalog.plans.star_store import StarStore
from starcatalog.sources import csv_file
from starcatalog.sources import exports as exp
from starcatalog.sources.csv_tables import read_csv_table, write_csv_table
from starcatalog.streaming import changes as st_changes
from starcatalog.streaming import exports as st_exports
from starcatalog.streaming import titles as st_titles
from starcatalog.streaming.sinks import current_values
from starcatalog.streaming.sources import stream_table
from starcatalog.workspace import run_dir, shared_dir, stored

AS_OF_SETTING = "starcatalog.as_of"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_rows")


def resolve_as_of(spark: SparkSession, as_of: str | dt.date | None = None):
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_SETTING, None)


def _clean(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return cat.clean_titles(catalog_rows(spark, tables_dir), resolve_as_of(spark, as_of))


def _star(spark: SparkSession, tables_dir: str, as_of=None) -> cat.StarSchema:
    return cat.build_star_schema(catalog_rows(spark, tables_dir), resolve_as_of(spark, as_of))


# Cleaning steps


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.kept_titles(catalog_rows(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = cat.filled_titles(cat.kept_titles(catalog_rows(spark, tables_dir)))
    return filled.select("row_pos", "show_id", "director", "cast", "country", "date_added", "rating", "duration", "description")


def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = cat.kept_titles(catalog_rows(spark, tables_dir))
    std = cat.standardized_titles(cat.filled_titles(kept))
    return std.select("row_pos", "show_id", "type", "title", "director", "country", "rating", "listed_in")


def parse_date_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("row_pos", "date_added_clean")


def added_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("row_pos", "ano_adicao", "mes_adicao", "nome_mes")


def days_in_catalog(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _clean(spark, tables_dir, as_of).select("row_pos", "dias_no_catalogo")


def movie_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("row_pos", "duracao_minutos")


def show_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("row_pos", "numero_temporadas")


# Star schema


def fact_titles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _star(spark, tables_dir, as_of).fato_titulos


def titles_of_type(spark: SparkSession, tables_dir: str, type_value: str = cat.MOVIE, as_of=None) -> DataFrame:
    """Fact rows of one cleaned type; titles are filtered before their keys are looked up."""
    star = _star(spark, tables_dir, as_of)
    return cat.fact_titles(star.clean.where(F.col("type") == F.lit(type_value)), star.dim_tipo)


def attach_type_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return cat.with_type_key(star.clean, star.dim_tipo).select("row_pos", "show_id", "type", "id_tipo")


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.genre_mentions(_clean(spark, tables_dir)).select("show_id", "row_pos", "pos", "genero")


def explode_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.country_mentions(_clean(spark, tables_dir)).select("show_id", "row_pos", "pos", "pais")


def explode_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.cast_mentions(_clean(spark, tables_dir)).select("show_id", "row_pos", "pos", "ator")


def country_tokens_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_country_mentions(_clean(spark, tables_dir)).select("show_id", "row_pos", "pos", "pais")


def dim_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_tipo


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_tempo


def dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_genero


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_pais


def dim_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_elenco


def bridge_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).fato_titulo_genero


def bridge_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).fato_titulo_pais


def bridge_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).fato_titulo_elenco


def build_star_schema(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    shared_dir(spark)
    star = cat.StarSchema(_clean(spark, tables_dir, as_of).checkpoint())
    return cat.denormalized_titles(star).select(*cat.STAR_COLUMNS)


def uniform_name_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genres, countries and actors of every title, each under one spelling and key."""
    return names.uniform_mentions(cat.kept_titles(catalog_rows(spark, tables_dir)))


def same_work_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work that each title belongs to, where the catalog lists one under several keys."""
    return works.same_works(catalog_rows(spark, tables_dir))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar others of every title."""
    return similar.similar_titles(catalog_rows(spark, tables_dir))


# Quality audits


def preview_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.preview_head(catalog_rows(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.raw_profile(catalog_rows(spark, tables_dir))


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.dedup_audit(catalog_rows(spark, tables_dir))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.duplicate_keys_report(catalog_rows(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.null_profile(catalog_rows(spark, tables_dir))


def null_fill_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.null_fill_audit(catalog_rows(spark, tables_dir))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.date_parse_audit(_clean(spark, tables_dir))


def duration_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.duration_coverage(_clean(spark, tables_dir))


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.load_manifest(_star(spark, tables_dir))


# Catalog reports


def total_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.total_titles(_star(spark, tables_dir))


def movie_show_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.movie_show_counts(_clean(spark, tables_dir))


def release_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.release_year_range(_clean(spark, tables_dir))


def avg_movie_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.avg_movie_minutes(_clean(spark, tables_dir))


def dimension_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.dimension_cardinalities(_star(spark, tables_dir))


def catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.catalog_summary(_star(spark, tables_dir))


def peak_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.peak_release_year(_clean(spark, tables_dir))


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.type_distribution(_clean(spark, tables_dir))


def releases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.releases_by_year(_clean(spark, tables_dir))


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_genres(_star(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_countries(_star(spark, tables_dir))


def genre_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_distribution(_star(spark, tables_dir))


def country_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.country_distribution(_star(spark, tables_dir))


def attach_date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.attach_date_key(_star(spark, tables_dir))


def releases_by_year_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.releases_by_year_and_type(_clean(spark, tables_dir))


def additions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.additions_by_month(_clean(spark, tables_dir))


def genre_country_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_country_matrix(_star(spark, tables_dir))


def top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_actors(_star(spark, tables_dir))


def top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_directors(_clean(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.dashboard_cube(_clean(spark, tables_dir))


def top_genres_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_genres_per_country(rep.genre_country_matrix(_star(spark, tables_dir)))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.rating_distribution(_clean(spark, tables_dir))


def catalog_tenure_by_type(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rep.catalog_tenure_by_type(_clean(spark, tables_dir, as_of))


def quality_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = catalog_rows(spark, tables_dir)
    return rep.quality_audit_report(raw, cat.build_star_schema(raw, resolve_as_of(spark)))


# Approximate monitoring figures


def approx_dimension_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_dimension_cardinalities(_star(spark, tables_dir))


def approx_top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_top_actors(_star(spark, tables_dir))


def approx_movie_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_movie_minutes_quantiles(_clean(spark, tables_dir))


# Raw CSV export files


def catalog_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(exp.reading_session(spark), tables_dir, "catalog_exports")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.scan_exports(catalog_exports(spark, tables_dir))


def export_record_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that cannot be loaded to a quarantine table and return it as stored."""
    target = _output_dir(spark, "export_quarantine", out_dir)
    bad = exp.quarantine_records(catalog_exports(spark, tables_dir))
    bad.write.mode("overwrite").parquet(target)
    return spark.read.schema(bad.schema).parquet(target)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.file_audit(catalog_exports(spark, tables_dir))


# Change feed

SNAPSHOT_SETTING = "starcatalog.snapshot_at"
# Moment of the catalog snapshot when none is given: the middle of the feed's half year.
DEFAULT_SNAPSHOT_AT = "2025-04-01T00:00:00+00:00"


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_changes")


def change_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chg.change_feed_audit(catalog_changes(spark, tables_dir))


def catalog_change_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the whole change feed into the current-title table at ``table_dir``, which is loaded from
    the catalog first if it isn't there, and return the table as it stands."""
    target = _output_dir(spark, "current_titles", table_dir)
    title_table.load(cat.kept_titles(catalog_rows(spark, tables_dir)), target)
    title_table.merge_changes(catalog_changes(spark, tables_dir), target)
    return title_table.current_titles(spark, target)


def star_schema_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Bring the star schema stored in ``out_dir`` up to date with the change feed, after a first load
    from the catalog if it isn't there. Returns its members with their keys and numbers of rows."""
    store = StarStore(spark, _output_dir(spark, "star_store", out_dir))
    as_of = resolve_as_of(spark, as_of)
    store.load(catalog_rows(spark, tables_dir), as_of)
    store.apply(catalog_changes(spark, tables_dir), as_of)
    return store.members()


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every title with the time it was valid."""
    return history.title_history(catalog_rows(spark, tables_dir), catalog_changes(spark, tables_dir))


def genre_turnover_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that each genre gained and lost per month."""
    return turnover.genre_turnover(catalog_rows(spark, tables_dir), catalog_changes(spark, tables_dir))


def load_catalog_version(spark: SparkSession, tables_dir: str, table_dir: str, at: str | dt.datetime) -> DataFrame:
    """Bring the current-title table at ``table_dir`` to the full catalog version in ``tables_dir``,
    published at ``at``, by the changes between the two. Returns the differences; a title without a key
    is only reported."""
    new = cat.kept_titles(catalog_rows(spark, tables_dir))
    title_table.load(new, table_dir)
    differences = stored(versions.version_changes(title_table.current_titles(spark, table_dir), new), "version-changes")
    title_table.merge_changes(versions.as_changes(differences, at), table_dir)
    return differences


def catalog_snapshot_at(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The current titles at ``at``; else the ``starcatalog.snapshot_at`` setting, else the
    default moment."""
    at = at or spark.conf.get(SNAPSHOT_SETTING, None) or DEFAULT_SNAPSHOT_AT
    return chg.snapshot_at(catalog_rows(spark, tables_dir), catalog_changes(spark, tables_dir), at)


# Sinks

OUTPUT_SETTING = "starcatalog.output_dir"
DATABASE_SETTING = "starcatalog.database"
DEFAULT_DATABASE = "starcatalog"


def _output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    if given:
        return given
    base = spark.conf.get(OUTPUT_SETTING, None)
    return f"{base.rstrip('/')}/{name}" if base else run_dir(spark, name)


def csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_pais as a headed CSV folder and return it as read back from the folder."""
    target = _output_dir(spark, "dim_pais_csv", out_dir)
    dim = _star(spark, tables_dir).dim_pais
    write_csv_table(dim, target)
    return read_csv_table(spark, target, dim.schema)


def catalog_etl_full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Full refresh from the CSV export files to nine headed CSV table folders."""
    target = _output_dir(spark, "catalog_etl", out_dir)
    return load.full_refresh(spark, catalog_exports(spark, tables_dir), target, resolve_as_of(spark, as_of))


def star_schema_table_load(spark: SparkSession, tables_dir: str, database: str | None = None, as_of=None) -> DataFrame:
    """Store the nine star-schema tables of the raw catalog as managed tables."""
    db = database or spark.conf.get(DATABASE_SETTING, None) or DEFAULT_DATABASE
    shared_dir(spark)
    # Nine tables read the cleaned titles: checkpoint them once to the shared folder.
    clean = cat.clean_titles(catalog_rows(spark, tables_dir), resolve_as_of(spark, as_of)).checkpoint()
    return load.load_tables(spark, cat.StarSchema(clean), db)


def csv_folder_to_star_schema(spark: SparkSession, csv_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """The whole load from a folder of raw ``.csv`` files to nine CSV table folders.

    Returns one row per title with what the star schema says of it.
    """
    target = _output_dir(spark, "csv_folder_load", out_dir)
    star = load.refresh_from_exports(exp.read_csv_folder(spark, csv_dir), target, resolve_as_of(spark, as_of))
    return cat.denormalized_titles(star).select(
        "show_id", "type", "title", "data_adicao", "release_year", "duracao_minutos", "numero_temporadas", "generos", "paises", "atores"
    )


def csv_file_to_raw_layer(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load one headed CSV file of any size into the raw layer; records that can't be bound go to a
    quarantine beside it. Returns the stored records in file order."""
    target = _output_dir(spark, "csv_file_load", out_dir).rstrip("/")
    records = csv_file.read_records(spark, csv_path)
    exp.scan_records(records).drop("file_id").write.mode("overwrite").parquet(f"{target}/raw")
    exp.unbound_records(records).drop("file_id").write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/raw")


# Streams. Each job consumes its whole input (available-now trigger) into a table folder
# with its own checkpoint, then returns the table as stored. Given the same folder again, a
# job resumes from its checkpoint and consumes only what landed since.


def stream_dedup_titles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _output_dir(spark, "stream_dedup_titles", out_dir).rstrip("/")
    st_titles.start_dedup(stream_table(spark, tables_dir, "catalog_rows"), f"{root}/titles", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/titles").select(*cat.RAW_COLUMNS)


def stream_genre_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _output_dir(spark, "stream_genre_counts", out_dir).rstrip("/")
    st_titles.start_genre_counts(
        stream_table(spark, tables_dir, "catalog_rows"), f"{root}/counts", f"{root}/titles", f"{root}/_checkpoint"
    ).awaitTermination()
    return current_values(spark, f"{root}/counts", ["genero"], "genero string, n long, _batch_id long")


def catalog_change_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _output_dir(spark, "catalog_change_stream", out_dir).rstrip("/")
    table = f"{root}/titles"
    title_table.load(cat.kept_titles(catalog_rows(spark, tables_dir)), table)
    st_changes.start(stream_table(spark, tables_dir, "catalog_changes"), table, f"{root}/_checkpoint").awaitTermination()
    return title_table.current_titles(spark, table)


def export_file_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _output_dir(spark, "export_file_stream_ingest", out_dir).rstrip("/")
    queries = st_exports.start(
        stream_table(exp.reading_session(spark), tables_dir, "catalog_exports"), f"{root}/raw", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/raw").select(*exp.SCAN_COLUMNS)
