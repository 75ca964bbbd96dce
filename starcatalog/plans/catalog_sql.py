"""Reference SQL (DuckDB dialect) stating what the catalog jobs compute.

Each constant is a complete query over the tables ``catalog_rows`` and friends registered as
views; the tests run them in DuckDB and compare with the Spark jobs. They restate the rules
independently of the DataFrame code: keep-first by ``row_pos``, fill, strip, re-case, parse,
split, number by first appearance.
"""

from __future__ import annotations

from starcatalog.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")
_WS_CLASS = "[" + WHITESPACE.replace("\\", "\\\\") + "]"
_AS_OF = "DATE '{as_of}'"

_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"

# Kept, filled, standardized and derived titles; every query below starts from these CTEs.
CLEAN_TITLES_CTES = f"""
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY row_pos) AS rn FROM catalog_rows
  ) WHERE rn = 1
),
filled AS (
  SELECT row_pos, show_id, type, title,
         coalesce(director, 'Desconhecido') AS director,
         coalesce("cast", 'Desconhecido') AS "cast",
         coalesce(country, 'Desconhecido') AS country,
         coalesce(date_added, 'Desconhecido') AS date_added,
         release_year,
         coalesce(rating, 'Desconhecido') AS rating,
         coalesce(duration, 'Desconhecido') AS duration,
         listed_in,
         coalesce(description, '') AS description
  FROM kept
),
std AS (
  SELECT row_pos, show_id,
         array_to_string(list_transform(string_split(lower(trim(type, '{_WS}')), ' '),
                                        lambda w: upper(w[1]) || w[2:]), ' ') AS type,
         trim(title, '{_WS}') AS title,
         trim(director, '{_WS}') AS director,
         "cast",
         trim(country, '{_WS}') AS country,
         date_added, release_year,
         upper(trim(rating, '{_WS}')) AS rating,
         duration,
         trim(listed_in, '{_WS}') AS listed_in,
         description
  FROM filled
),
dated AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(date_added, '{_WS}'),
                             '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december){_WS_CLASS}+([0-9]{{1,2}}),{_WS_CLASS}+([0-9]{{4}})$')
    THEN try_strptime(
        regexp_extract(trim(date_added, '{_WS}'), '{_WS_CLASS}([0-9]{{4}})$', 1) || '-' ||
        CAST(list_position({_MONTHS}, lower(regexp_extract(trim(date_added, '{_WS}'), '^([A-Za-z]+)', 1))) AS VARCHAR) || '-' ||
        regexp_extract(trim(date_added, '{_WS}'), '([0-9]{{1,2}}),', 1),
        '%Y-%m-%d')::DATE
    END AS date_added_clean
  FROM std
),
clean AS (
  SELECT *,
    CAST(year(date_added_clean) AS BIGINT) AS ano_adicao,
    CAST(month(date_added_clean) AS BIGINT) AS mes_adicao,
    strftime(date_added_clean, '%B') AS nome_mes,
    CAST(date_diff('day', date_added_clean, {_AS_OF}) AS BIGINT) AS dias_no_catalogo,
    CASE WHEN type = 'Movie' THEN TRY_CAST(regexp_extract(duration, '([0-9]+){_WS_CLASS}*min', 1) AS BIGINT) END AS duracao_minutos,
    CASE WHEN type = 'Tv Show' THEN TRY_CAST(regexp_extract(duration, '([0-9]+){_WS_CLASS}*[Ss]eason', 1) AS BIGINT) END AS numero_temporadas
  FROM dated
),
genre_tokens AS (
  SELECT show_id, row_pos, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS pos, trim(unnest(l), '{_WS}') AS genero
  FROM (SELECT show_id, row_pos, string_split(listed_in, ', ') AS l FROM clean WHERE listed_in IS NOT NULL)
),
country_tokens AS (
  SELECT * FROM (
    SELECT show_id, row_pos, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS pos, trim(unnest(l), '{_WS}') AS pais
    FROM (SELECT show_id, row_pos, string_split(country, ', ') AS l FROM clean)
  ) WHERE pais <> 'Desconhecido'
),
cast_tokens AS (
  SELECT * FROM (
    SELECT show_id, row_pos, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS pos, trim(unnest(l), '{_WS}') AS ator
    FROM (SELECT show_id, row_pos, string_split("cast", ', ') AS l FROM clean)
  ) WHERE ator <> 'Desconhecido'
),
dim_tipo AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS id_tipo, type
  FROM (SELECT type, min(row_pos) AS first_pos FROM clean WHERE type IS NOT NULL GROUP BY type)
),
dim_genero AS (
  SELECT CAST(row_number() OVER (ORDER BY r, p) AS BIGINT) AS id_genero, genero
  FROM (SELECT genero, arg_min(row_pos, row_pos * 100000 + pos) AS r, arg_min(pos, row_pos * 100000 + pos) AS p FROM genre_tokens GROUP BY genero)
),
dim_pais AS (
  SELECT CAST(row_number() OVER (ORDER BY r, p) AS BIGINT) AS id_pais, pais
  FROM (SELECT pais, arg_min(row_pos, row_pos * 100000 + pos) AS r, arg_min(pos, row_pos * 100000 + pos) AS p FROM country_tokens GROUP BY pais)
),
dim_elenco AS (
  SELECT CAST(row_number() OVER (ORDER BY r, p) AS BIGINT) AS id_ator, ator
  FROM (SELECT ator, arg_min(row_pos, row_pos * 100000 + pos) AS r, arg_min(pos, row_pos * 100000 + pos) AS p FROM cast_tokens GROUP BY ator)
),
dim_tempo AS (
  SELECT CAST(row_number() OVER (ORDER BY data) AS BIGINT) AS id_tempo, data,
         CAST(year(data) AS BIGINT) AS ano_adicao, CAST(month(data) AS BIGINT) AS mes_adicao,
         strftime(data, '%B') AS nome_mes
  FROM (SELECT DISTINCT date_added_clean AS data FROM clean WHERE date_added_clean IS NOT NULL)
),
fato_titulos AS (
  SELECT c.show_id, t.id_tipo, c.title, c.director, c.country, c.date_added_clean AS data_adicao,
         c.ano_adicao, c.mes_adicao, c.nome_mes, c.dias_no_catalogo, c.release_year, c.rating,
         c.duracao_minutos, c.numero_temporadas, c.description, c.type AS _type
  FROM clean c LEFT JOIN dim_tipo t ON c.type = t.type
),
fato_titulo_genero AS (SELECT g.show_id, d.id_genero FROM genre_tokens g JOIN dim_genero d USING (genero)),
fato_titulo_pais AS (SELECT g.show_id, d.id_pais FROM country_tokens g JOIN dim_pais d USING (pais)),
fato_titulo_elenco AS (SELECT g.show_id, d.id_ator FROM cast_tokens g JOIN dim_elenco d USING (ator))
"""

FACT_COLS = (
    "show_id, id_tipo, title, director, country, data_adicao, ano_adicao, mes_adicao, nome_mes, "
    "dias_no_catalogo, release_year, rating, duracao_minutos, numero_temporadas, description"
)


def _q(body: str) -> str:
    return "WITH " + CLEAN_TITLES_CTES + body


_B = "CAST({} AS BIGINT)".format

# Distinct titles per (genre, country) pair of one title's own genres and countries.
GENRE_COUNTRY_PAIRS = (
    "SELECT dg.genero, dp.pais, CAST(count(DISTINCT g.show_id) AS BIGINT) AS n "
    "FROM fato_titulo_genero g JOIN fato_titulo_pais p ON g.show_id = p.show_id "
    "JOIN dim_genero dg ON g.id_genero = dg.id_genero JOIN dim_pais dp ON p.id_pais = dp.id_pais "
    "WHERE g.show_id IS NOT NULL GROUP BY dg.genero, dp.pais"
)

CATALOG_SQL = {
    "dedup_keep_first": _q("SELECT * FROM kept"),
    "fill_defaults": _q("SELECT row_pos, show_id, director, \"cast\", country, date_added, rating, duration, description FROM filled"),
    "standardize_text": _q("SELECT row_pos, show_id, type, title, director, country, rating, listed_in FROM std"),
    "parse_date_added": _q("SELECT row_pos, date_added_clean FROM clean"),
    "added_date_parts": _q("SELECT row_pos, ano_adicao, mes_adicao, nome_mes FROM clean"),
    "days_in_catalog": _q("SELECT row_pos, dias_no_catalogo FROM clean"),
    "movie_minutes": _q("SELECT row_pos, duracao_minutos FROM clean"),
    "show_seasons": _q("SELECT row_pos, numero_temporadas FROM clean"),
    "fact_titles": _q(f"SELECT {FACT_COLS} FROM fato_titulos"),
    "titles_of_type": _q(f"SELECT {FACT_COLS} FROM fato_titulos WHERE _type = 'Movie'"),
    "attach_type_key": _q("SELECT c.row_pos, c.show_id, c.type, t.id_tipo FROM clean c LEFT JOIN dim_tipo t USING (type)"),
    "explode_genres": _q("SELECT show_id, row_pos, pos, genero FROM genre_tokens"),
    "explode_countries": _q("SELECT show_id, row_pos, pos, pais FROM country_tokens"),
    "explode_cast": _q("SELECT show_id, row_pos, pos, ator FROM cast_tokens"),
    "dim_type": _q("SELECT * FROM dim_tipo"),
    "dim_date": _q("SELECT * FROM dim_tempo"),
    "dim_genre": _q("SELECT * FROM dim_genero"),
    "dim_country": _q("SELECT * FROM dim_pais"),
    "dim_cast": _q("SELECT * FROM dim_elenco"),
    "bridge_genre": _q("SELECT * FROM fato_titulo_genero"),
    "bridge_country": _q("SELECT * FROM fato_titulo_pais"),
    "bridge_cast": _q("SELECT * FROM fato_titulo_elenco"),
    "preview_head": "SELECT * FROM catalog_rows ORDER BY row_pos LIMIT 3",
    "raw_profile": (
        "SELECT column_name, CAST(ordinal_position AS BIGINT) AS position, "
        "(SELECT CAST(count(*) AS BIGINT) FROM catalog_rows) AS n_rows "
        "FROM information_schema.columns WHERE table_name = 'catalog_rows'"
    ),
    "dedup_audit": _q(
        "SELECT CAST((SELECT count(*) FROM catalog_rows) - count(*) AS BIGINT) AS removed, "
        "CAST(count(*) AS BIGINT) AS remaining FROM kept"
    ),
    "duplicate_keys_report": (
        "SELECT show_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(min(row_pos) AS BIGINT) AS first_row_pos, "
        "CAST(count(DISTINCT (type, title, director, \"cast\", country, date_added, release_year, rating, "
        "duration, listed_in, description)) AS BIGINT) AS n_versions "
        "FROM catalog_rows GROUP BY show_id HAVING count(*) > 1"
    ),
    "null_profile": _q(
        "SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (UNPIVOT (SELECT "
        + ", ".join(
            f"count_if(\"{c}\" IS NULL) AS \"{c}\""
            for c in ["row_pos", "show_id", "type", "title", "director", "cast", "country", "date_added",
                      "release_year", "rating", "duration", "listed_in", "description"]
        )
        + " FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"
    ),
    "null_fill_audit": _q(
        " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, CAST(count_if(k.\"{c}\" IS NULL) AS BIGINT) AS nulls_before, "
            f"CAST(count_if(f.\"{c}\" IS NULL) AS BIGINT) AS nulls_after FROM kept k JOIN filled f USING (row_pos)"
            for c in ["director", "cast", "country", "date_added", "rating", "duration"]
        )
    ),
    "date_parse_audit": _q(
        "SELECT CAST(count(date_added_clean) AS BIGINT) AS parsed, "
        "CAST(count_if(date_added_clean IS NULL) AS BIGINT) AS invalid FROM clean"
    ),
    "duration_coverage": _q(
        "SELECT CAST(count_if(type = 'Movie' AND duracao_minutos IS NOT NULL) AS BIGINT) AS movies_with_minutes, "
        "CAST(count_if(type = 'Tv Show' AND numero_temporadas IS NOT NULL) AS BIGINT) AS shows_with_seasons FROM clean"
    ),
    "load_manifest": _q(
        " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
            for t in ["fato_titulos", "fato_titulo_genero", "fato_titulo_pais", "fato_titulo_elenco",
                      "dim_tipo", "dim_genero", "dim_pais", "dim_elenco", "dim_tempo"]
        )
    ),
    "total_titles": _q("SELECT CAST(count(*) AS BIGINT) AS total FROM fato_titulos"),
    "movie_show_counts": _q(
        "SELECT CAST(count_if(type = 'Movie') AS BIGINT) AS movies, CAST(count_if(type = 'Tv Show') AS BIGINT) AS shows FROM clean"
    ),
    "release_year_range": _q(
        "SELECT CAST(min(release_year) AS BIGINT) AS min_year, CAST(max(release_year) AS BIGINT) AS max_year FROM clean"
    ),
    "avg_movie_minutes": _q(
        "SELECT avg(duracao_minutos) AS mean_minutes, CAST(round_even(avg(duracao_minutos), 0) AS BIGINT) AS avg_minutes "
        "FROM clean WHERE type = 'Movie'"
    ),
    "dimension_cardinalities": _q(
        " UNION ALL ".join(
            f"SELECT '{t}' AS dimension, CAST(count(*) AS BIGINT) AS members FROM {t}"
            for t in ["dim_tempo", "dim_genero", "dim_pais", "dim_elenco"]
        )
    ),
    "catalog_summary": _q(
        "SELECT CAST(count(*) AS BIGINT) AS total_titles, CAST(count_if(type = 'Movie') AS BIGINT) AS movies, "
        "CAST(count_if(type = 'Tv Show') AS BIGINT) AS shows, CAST(min(release_year) AS BIGINT) AS min_year, "
        "CAST(max(release_year) AS BIGINT) AS max_year, "
        "CAST(round_even(avg(CASE WHEN type = 'Movie' THEN duracao_minutos END), 0) AS BIGINT) AS avg_movie_minutes, "
        "(SELECT CAST(count(*) AS BIGINT) FROM dim_pais) AS n_countries, "
        "(SELECT CAST(count(*) AS BIGINT) FROM dim_genero) AS n_genres, "
        "(SELECT CAST(count(*) AS BIGINT) FROM dim_elenco) AS n_actors FROM clean"
    ),
    "peak_release_year": _q(
        "SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM fato_titulos WHERE release_year IS NOT NULL "
        "GROUP BY release_year ORDER BY n DESC, release_year LIMIT 1"
    ),
    "type_distribution": _q(
        "SELECT d.type, CAST(count(f.id_tipo) AS BIGINT) AS n, "
        "count(f.id_tipo) / (SELECT count(*) FROM fato_titulos WHERE id_tipo IS NOT NULL) AS share "
        "FROM dim_tipo d LEFT JOIN fato_titulos f USING (id_tipo) GROUP BY d.type"
    ),
    "releases_by_year": _q(
        "SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM fato_titulos WHERE release_year IS NOT NULL GROUP BY release_year"
    ),
    "top_genres": _q(
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, genero) AS BIGINT) AS rank, genero, n FROM ("
        "SELECT d.genero, CAST(count(*) AS BIGINT) AS n FROM fato_titulo_genero b JOIN dim_genero d USING (id_genero) "
        "GROUP BY d.genero) ORDER BY n DESC, genero LIMIT 10"
    ),
    "top_countries": _q(
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, pais) AS BIGINT) AS rank, pais, n FROM ("
        "SELECT d.pais, CAST(count(*) AS BIGINT) AS n FROM fato_titulo_pais b JOIN dim_pais d USING (id_pais) "
        "GROUP BY d.pais) ORDER BY n DESC, pais LIMIT 10"
    ),
    "genre_distribution": _q(
        "SELECT d.genero, CAST(count(DISTINCT b.show_id) AS BIGINT) AS n FROM dim_genero d "
        "LEFT JOIN fato_titulo_genero b USING (id_genero) GROUP BY d.genero"
    ),
    "country_distribution": _q(
        "SELECT d.pais, CAST(count(DISTINCT b.show_id) AS BIGINT) AS n FROM dim_pais d "
        "LEFT JOIN fato_titulo_pais b USING (id_pais) GROUP BY d.pais"
    ),
    "attach_date_key": _q(
        "SELECT f.show_id, t.id_tempo FROM fato_titulos f LEFT JOIN dim_tempo t ON f.data_adicao = t.data"
    ),
    "releases_by_year_and_type": _q(
        "SELECT f.release_year, d.type, CAST(count(*) AS BIGINT) AS n FROM fato_titulos f JOIN dim_tipo d USING (id_tipo) "
        "WHERE f.release_year IS NOT NULL GROUP BY f.release_year, d.type"
    ),
    "additions_by_month": _q(
        "SELECT ano_adicao, mes_adicao, nome_mes, n, CAST(sum(n) OVER (ORDER BY ano_adicao, mes_adicao) AS BIGINT) AS cumulative "
        "FROM (SELECT ano_adicao, mes_adicao, any_value(nome_mes) AS nome_mes, CAST(count(*) AS BIGINT) AS n "
        "FROM fato_titulos WHERE ano_adicao IS NOT NULL GROUP BY ano_adicao, mes_adicao)"
    ),
    "genre_country_matrix": _q(GENRE_COUNTRY_PAIRS),
    "top_actors": _q(
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, ator) AS BIGINT) AS rank, ator, n FROM ("
        "SELECT d.ator, CAST(count(*) AS BIGINT) AS n FROM fato_titulo_elenco b JOIN dim_elenco d USING (id_ator) "
        "GROUP BY d.ator) ORDER BY n DESC, ator LIMIT 10"
    ),
    "top_directors": _q(
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, director) AS BIGINT) AS rank, director, n FROM ("
        "SELECT director, CAST(count(*) AS BIGINT) AS n FROM fato_titulos "
        "WHERE director IS NOT NULL AND director <> 'Desconhecido' "
        "GROUP BY director) ORDER BY n DESC, director LIMIT 10"
    ),
    "top_genres_per_country": _q(
        "SELECT pais, rank, genero, n FROM (SELECT pais, genero, n, "
        "CAST(row_number() OVER (PARTITION BY pais ORDER BY n DESC, genero) AS BIGINT) AS rank "
        "FROM (" + GENRE_COUNTRY_PAIRS + ")) WHERE rank <= 3"
    ),
    "rating_distribution": _q("SELECT rating, type, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY rating, type"),
    "catalog_tenure_by_type": _q(
        "SELECT d.type, CAST(count(f.dias_no_catalogo) AS BIGINT) AS n_dated, CAST(min(f.dias_no_catalogo) AS BIGINT) AS min_days, "
        "CAST(max(f.dias_no_catalogo) AS BIGINT) AS max_days, avg(f.dias_no_catalogo) AS mean_days "
        "FROM dim_tipo d LEFT JOIN fato_titulos f USING (id_tipo) GROUP BY d.type"
    ),
    "quality_audit_report": _q(
        " UNION ALL ".join(
            f"SELECT '{m}' AS metric, CAST(({v}) AS BIGINT) AS value"
            for m, v in [
                ("raw_rows", "SELECT count(*) FROM catalog_rows"),
                ("duplicates_removed", "SELECT (SELECT count(*) FROM catalog_rows) - count(*) FROM kept"),
                ("kept_titles", "SELECT count(*) FROM kept"),
                ("dates_parsed", "SELECT count(date_added_clean) FROM clean"),
                ("dates_invalid", "SELECT count_if(date_added_clean IS NULL) FROM clean"),
                ("movies_with_minutes", "SELECT count_if(type = 'Movie' AND duracao_minutos IS NOT NULL) FROM clean"),
                ("shows_with_seasons", "SELECT count_if(type = 'Tv Show' AND numero_temporadas IS NOT NULL) FROM clean"),
                ("null_type", "SELECT count_if(type IS NULL) FROM kept"),
                ("null_listed_in", "SELECT count_if(listed_in IS NULL) FROM kept"),
                ("genre_mentions", "SELECT count(*) FROM fato_titulo_genero"),
                ("country_mentions", "SELECT count(*) FROM fato_titulo_pais"),
                ("cast_mentions", "SELECT count(*) FROM fato_titulo_elenco"),
            ]
        )
    ),
}


def catalog_sql(as_of: str = "2025-01-01") -> dict[str, str]:
    """The reference SQL with the tenure reference date filled in."""
    return {k: v.replace(_AS_OF, f"DATE '{as_of}'") for k, v in CATALOG_SQL.items()}
