"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each statement reads the feed tables registered as views under their own
names (``report_lines``, ``report_files``, ``region_registry``,
``date_registry``) and computes the same rows as the job of the same name.
The shared layers are common table expressions: typed lines, bronze,
silver and the named facts.  Tests compare the jobs with these statements.
"""

from __future__ import annotations

# Missing-value tokens, as a SQL list (the same list as schemas.MISSING_TOKENS).
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _count(c: str) -> str:
    t = _tok(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({t}) AS DECIMAL(38,18)), 0) AS INTEGER) END"
    )


def _double(c: str) -> str:
    t = _tok(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({t}) AS DOUBLE) END"
    )


def _title(c: str) -> str:
    return (
        "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
        "regexp_extract_all(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), "
        "'[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+'), "
        "lambda t: upper(t[1]) || t[2:]), '') END"
    ).format(c=c)


_FILE_DATE = (
    "CASE WHEN regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\\.csv') "
    "THEN TRY_CAST(try_strptime(substr(file_name, 1, 10), '%m-%d-%Y') AS DATE) END"
)

_COUNTS = ("confirmed", "deaths", "recovered", "active")
_DOUBLES = ("lat", "long_", "incident_rate", "case_fatality_ratio")
_BAD = " OR ".join(
    [f"({_tok(c)} IS NOT NULL AND {_count(c)} IS NULL)" for c in _COUNTS]
    + [f"({_tok(c)} IS NOT NULL AND {_double(c)} IS NULL)" for c in _DOUBLES]
    + [
        f"({_tok('fips')} IS NOT NULL AND TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match({_tok('fips')}, "
        f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') THEN trim({_tok('fips')}) END AS DECIMAL(38,18)), 2) "
        f"AS DECIMAL(10,2)) IS NULL)",
        f"({_tok('last_update')} IS NOT NULL AND NOT regexp_full_match({_tok('last_update')}, "
        f"'\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\s*'))",
    ]
)

_KNOWN = (
    "'fips', 'admin2', 'province_state', 'country_region', 'last_update', 'lat', 'long_', "
    "'confirmed', 'deaths', 'recovered', 'active', 'combined_key', 'incident_rate', 'case_fatality_ratio'"
)

# Common table expressions: typed lines, file verdicts, bronze, silver, facts.
FEED_LAYERS_SQL = f"""
typed AS (
  SELECT file_name,
         {_tok('admin2')} AS admin2, {_tok('province_state')} AS province_state,
         {_tok('country_region')} AS country_region, {_tok('combined_key')} AS combined_key,
         {', '.join(f'{_count(c)} AS {c}' for c in _COUNTS)},
         {', '.join(f'{_double(c)} AS {c}' for c in _DOUBLES)},
         {_FILE_DATE} AS ingested_at,
         ({_BAD}) AS bad_value
  FROM report_lines
),
headers AS (
  SELECT file_name,
         bool_and(lower(regexp_replace(h, '^\\s+|\\s+$', '', 'g')) IN ({_KNOWN})) AS header_ok
  FROM (SELECT file_name, unnest(string_split(header_line, ',')) AS h FROM report_files)
  GROUP BY file_name
),
per_file AS (
  SELECT file_name, bool_or(bad_value) AS any_bad,
         bool_or(coalesce(length(admin2) > 255, false) OR coalesce(length(province_state) > 255, false)
                 OR coalesce(length(country_region) > 255, false)
                 OR coalesce(length(combined_key) > 500, false)) AS any_long
  FROM typed GROUP BY file_name
),
loadable AS (
  SELECT f.file_name FROM report_files f
  LEFT JOIN headers h USING (file_name) LEFT JOIN per_file p USING (file_name)
  WHERE {_FILE_DATE.replace('file_name', 'f.file_name')} IS NOT NULL
    AND coalesce(h.header_ok, true) AND NOT coalesce(p.any_bad, false) AND NOT coalesce(p.any_long, false)
),
bronze AS (SELECT t.* FROM typed t WHERE t.file_name IN (SELECT file_name FROM loadable)),
silver AS (
  SELECT CASE WHEN {_title('province_state')} IN ('None', 'Unknown', '', ' ', 'N/A', 'null') THEN 'None'
              ELSE {_title('province_state')} END AS province_state,
         {_title('country_region')} AS country_region,
         confirmed, deaths, recovered, active, incident_rate, case_fatality_ratio, ingested_at
  FROM bronze
  WHERE country_region IS NOT NULL AND confirmed IS NOT NULL AND deaths IS NOT NULL
    AND recovered IS NOT NULL AND active IS NOT NULL AND incident_rate IS NOT NULL
    AND case_fatality_ratio IS NOT NULL AND NOT isnan(incident_rate) AND NOT isnan(case_fatality_ratio)
    AND confirmed >= 0 AND deaths >= 0 AND recovered >= 0 AND active >= 0 AND incident_rate >= 0
),
stored_keys AS (
  SELECT country_region, province_state, min(region_key) AS region_key
  FROM region_registry GROUP BY country_region, province_state
),
facts AS (
  SELECT CAST(year(s.ingested_at) * 10000 + month(s.ingested_at) * 100 + day(s.ingested_at) AS INTEGER) AS date_key,
         coalesce(k.region_key, sha256(
           CASE WHEN s.country_region IS NULL THEN '-' ELSE length(s.country_region) || ':' || s.country_region END
           || '|' ||
           CASE WHEN s.province_state IS NULL THEN '-' ELSE length(s.province_state) || ':' || s.province_state END
         )) AS region_key,
         s.country_region, s.province_state,
         CAST(s.confirmed AS BIGINT) AS confirmed, CAST(s.deaths AS BIGINT) AS deaths,
         CAST(s.recovered AS BIGINT) AS recovered, CAST(s.active AS BIGINT) AS active,
         s.incident_rate, s.case_fatality_ratio
  FROM silver s LEFT JOIN stored_keys k
    ON s.country_region IS NOT DISTINCT FROM k.country_region
   AND s.province_state IS NOT DISTINCT FROM k.province_state
)
"""


def with_layers(select: str) -> str:
    """A statement over the feed layers: the shared CTEs, then ``select``."""
    return f"WITH {FEED_LAYERS_SQL.strip()}\n{select}"


# Silver rows of every batch.
SILVER_BACKFILL_SQL = with_layers(
    "SELECT province_state, country_region, confirmed, deaths, recovered, active, "
    "incident_rate, case_fatality_ratio, ingested_at FROM silver"
)

# Fact rows of every batch with region names.
GOLD_REBUILD_SQL = with_layers("SELECT * FROM facts")

# Ten newest dates: fact rows and totals.
DAILY_TOTALS_SQL = with_layers(
    "SELECT date_key, count(*) AS records, CAST(sum(confirmed) AS BIGINT) AS total_confirmed, "
    "CAST(sum(deaths) AS BIGINT) AS total_deaths FROM facts GROUP BY date_key "
    "ORDER BY date_key DESC LIMIT 10"
)

# Distinct regions of the cleansed rows.
DISTINCT_REGIONS_SQL = with_layers("SELECT DISTINCT country_region, province_state FROM silver")

# Per-country cleansed row counts.
VALUE_COUNTS_SQL = with_layers(
    "SELECT country_region AS value, count(*) AS count FROM silver "
    "WHERE country_region IS NOT NULL GROUP BY country_region"
)

# Per-date counts of rows whose active disagrees with the other counts.
MEASURE_CONSISTENCY_SQL = with_layers(
    "SELECT ingested_at, count(*) AS rows, "
    "count(*) FILTER (WHERE CAST(active AS BIGINT) <> CAST(confirmed AS BIGINT) - deaths - recovered) AS inconsistent, "
    "coalesce(max(abs(CAST(active AS BIGINT) - (CAST(confirmed AS BIGINT) - deaths - recovered))), 0) AS max_gap "
    "FROM silver GROUP BY ingested_at"
)

# Per-region first and last dates and dates reported.
REGION_FIRST_SEEN_SQL = with_layers(
    "SELECT country_region, province_state, min(ingested_at) AS first_date, max(ingested_at) AS last_date, "
    "count(DISTINCT ingested_at) AS days_reported FROM silver GROUP BY country_region, province_state"
)

# Daily new cases per region.
DAILY_NEW_CASES_SQL = with_layers(
    "SELECT country_region, province_state, ingested_at, confirmed, deaths, "
    "lag(ingested_at) OVER w AS previous_date, confirmed - lag(confirmed) OVER w AS new_confirmed, "
    "deaths - lag(deaths) OVER w AS new_deaths FROM ("
    "SELECT country_region, province_state, ingested_at, CAST(sum(confirmed) AS BIGINT) AS confirmed, "
    "CAST(sum(deaths) AS BIGINT) AS deaths FROM silver GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY country_region, province_state ORDER BY ingested_at)"
)

# Per date and country: case fatality from summed counts.
COUNTRY_CASE_FATALITY_SQL = with_layers(
    "SELECT ingested_at, country_region, CAST(sum(confirmed) AS BIGINT) AS confirmed, "
    "CAST(sum(deaths) AS BIGINT) AS deaths, "
    "CASE WHEN sum(confirmed) <> 0 THEN 100.0 * sum(deaths) / sum(confirmed) END AS cfr_pct, "
    "avg(case_fatality_ratio) AS reported_mean FROM silver GROUP BY ingested_at, country_region"
)

ORACLE_SQL = {
    "silver_backfill": SILVER_BACKFILL_SQL,
    "gold_rebuild": GOLD_REBUILD_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "distinct_regions": DISTINCT_REGIONS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "measure_consistency": MEASURE_CONSISTENCY_SQL,
    "region_first_seen": REGION_FIRST_SEEN_SQL,
    "daily_new_cases": DAILY_NEW_CASES_SQL,
    "country_case_fatality": COUNTRY_CASE_FATALITY_SQL,
}
