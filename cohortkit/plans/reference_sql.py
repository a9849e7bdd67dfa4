"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same table as the job of the same name, over views
named after the input tables. The test suite runs them with DuckDB and compares
the rows with the Spark jobs; they are a check, not an execution path.
"""

# Shared cohort steps: current admission versions, the wanted codes, index
# admission per person, earliest deaths, matching deaths and incident events.
_COHORT = """
WITH wanted(code) AS (VALUES ('C92.0'), ('C92.1'), ('C92.2'), ('C92.3'), ('C92.4'), ('C92.5'),
                             ('C92.7'), ('C92.9')),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) AS rn
    FROM admission) WHERE rn = 1),
adm_ids AS (
  SELECT DISTINCT codes_id FROM adm_diag
  WHERE pos IN ({positions}) AND upper(trim(codes)) IN (SELECT code FROM wanted)),
episodes AS (SELECT * FROM cur WHERE adm_code_id IN (SELECT codes_id FROM adm_ids)),
idx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chi
                                 ORDER BY cis, episode, adm_code_id) AS rn
    FROM episodes) WHERE rn = 1),
first_death AS (SELECT chi, min(dod) AS dod FROM death GROUP BY chi),
death_ids AS (
  SELECT DISTINCT codes_id FROM death_diag WHERE upper(trim(codes)) IN (SELECT code FROM wanted)),
mdeath AS (
  SELECT f.chi, f.dod FROM first_death f
  WHERE f.chi IN (SELECT chi FROM death WHERE death_code_id IN (SELECT codes_id FROM death_ids))),
ev_raw AS (
  SELECT coalesce(i.chi, m.chi) AS chi, i.dodis AS adm_date, m.dod AS death_date
  FROM idx i FULL OUTER JOIN mdeath m ON i.chi = m.chi),
ev AS (
  SELECT chi, adm_date, death_date, least(adm_date, death_date) AS do_event,
         CASE WHEN adm_date IS NOT NULL AND (death_date IS NULL OR adm_date <= death_date)
              THEN 'admission' ELSE 'death' END AS source
  FROM ev_raw WHERE coalesce(adm_date, death_date) IS NOT NULL),
pers AS (
  SELECT chi, min(dob) AS dob, min(sex) AS sex, min(hb) AS hb FROM person GROUP BY chi
  HAVING count(DISTINCT dob) = 1 AND count(DISTINCT sex) = 1 AND count(DISTINCT hb) = 1),
cnt AS (
  SELECT hb, age, sex, year, count(*) AS events FROM (
    SELECT p.hb, p.sex, CAST(round(datediff('day', p.dob, e.do_event) / 365.25) AS INTEGER) AS age,
           CAST(year(e.do_event) AS INTEGER) AS year
    FROM ev e JOIN pers p USING (chi))
  WHERE age <= 12 AND year >= 1995 GROUP BY ALL)
"""


def _cohort(positions: str = "1, 2, 3, 4") -> str:
    return _COHORT.replace("{positions}", positions)


_RATES_SELECT = """
SELECT c.hb, c.age, CASE c.sex WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' END AS sex, c.year, p.n,
       CAST(c.events AS BIGINT) AS events, 100000.0 * c.events / p.n AS rate
FROM cnt c JOIN population p USING (hb, age, sex, year)
"""

INCIDENCE_RATES_SQL = _cohort() + _RATES_SELECT
INCIDENCE_POSITIONS_1_2_SQL = _cohort("1, 2") + _RATES_SELECT

INCIDENCE_RATES_WITH_ZEROS_SQL = _cohort() + """
SELECT p.hb, p.age, CASE p.sex WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' END AS sex, p.year, p.n,
       CAST(coalesce(c.events, 0) AS BIGINT) AS events, 100000.0 * coalesce(c.events, 0) / p.n AS rate
FROM population p LEFT JOIN cnt c USING (hb, age, sex, year)
WHERE p.age <= 12 AND p.year >= 1995
"""

STRATIFIED_COUNTS_SQL = _cohort() + "SELECT hb, age, sex, year, CAST(events AS BIGINT) AS events FROM cnt"

INCIDENT_EVENTS_SQL = _cohort() + "SELECT chi, do_event FROM ev"

EVENT_SOURCE_SHARE_SQL = _cohort() + """
SELECT source, count(*) AS events, count(*) / sum(count(*)) OVER () AS share FROM ev GROUP BY source
"""

INDEX_ADMISSION_SQL = _cohort() + "SELECT chi, cis, doa, dodis FROM idx"

MATCH_ADMISSIONS_SQL = _cohort() + "SELECT adm_code_id, chi, cis, episode, doa, dodis FROM episodes"

MATCH_DEATHS_SQL = _cohort() + "SELECT chi, dod FROM mdeath"

EPISODES_TO_STAYS_SQL = _cohort() + """
SELECT chi, cis, episode, doa, dodis FROM (
  SELECT *, row_number() OVER (PARTITION BY chi, cis ORDER BY episode, adm_code_id) AS rn
  FROM episodes) WHERE rn = 1
"""

INDEX_FIRST_EPISODE_ONLY_SQL = _cohort() + """
SELECT chi, cis, doa, dodis FROM (
  SELECT *, row_number() OVER (PARTITION BY chi ORDER BY cis, dodis NULLS LAST, adm_code_id) AS rn
  FROM episodes WHERE episode = 1) WHERE rn = 1
"""

_FLAGS = """,
flags AS (
  SELECT i.chi, CASE WHEN d.dod IS NOT NULL AND i.dodis IS NOT NULL
                      AND datediff('day', i.dodis, d.dod) <= 30 THEN 1 ELSE 0 END AS death_30_day
  FROM idx i LEFT JOIN first_death d USING (chi)),
pers_hs AS (
  SELECT chi, min(sex) AS sex, min(hb) AS hb FROM person GROUP BY chi
  HAVING count(DISTINCT sex) = 1 AND count(DISTINCT hb) = 1)
"""

CASE_FATALITY_SQL = _cohort() + _FLAGS + """
SELECT CAST(sum(death_30_day) AS BIGINT) AS death_30_day, count(*) AS admission,
       round_even(100.0 * sum(death_30_day) / count(*), 1) AS case_fatality
FROM flags
"""

CASE_FATALITY_BY_GROUP_SQL = _cohort() + _FLAGS + """
SELECT p.hb, p.sex, CAST(sum(f.death_30_day) AS BIGINT) AS death_30_day, count(*) AS admission,
       round_even(100.0 * sum(f.death_30_day) / count(*), 1) AS case_fatality
FROM flags f JOIN pers_hs p USING (chi) GROUP BY p.hb, p.sex
"""

FIND_CODES_SQL = """
SELECT codes, count(*) AS n_rows FROM adm_diag WHERE contains(codes, 'C92') GROUP BY codes
"""

DEATH_REGISTRY_SQL = """
SELECT chi, min(dod) AS dod, arg_min(death_code_id, struct_pack(d := dod, i := death_code_id)) AS death_code_id,
       count(*) AS n_records
FROM death GROUP BY chi
"""

ADMISSION_CURRENT_SQL = """
SELECT adm_code_id, chi, cis, episode, doa, dodis, locn, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) AS rn
  FROM admission WHERE dodis IS NULL OR dodis >= doa) WHERE rn = 1
"""

_CURRENT_WITH_BOARD = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) AS rn
    FROM admission) WHERE rn = 1),
board AS (
  SELECT chi, CASE WHEN count(DISTINCT hb) = 1 THEN min(hb) ELSE 'Unknown' END AS hb
  FROM person GROUP BY chi),
j AS (SELECT c.*, coalesce(b.hb, 'Unknown') AS hb FROM cur c LEFT JOIN board b USING (chi))
"""

ADMISSIONS_BY_BOARD_YEAR_SQL = _CURRENT_WITH_BOARD + """
SELECT hb, CAST(year(doa) AS INTEGER) AS year, count(*) AS episodes,
       count(DISTINCT (chi, cis)) AS stays, count(DISTINCT chi) AS persons
FROM j GROUP BY ALL
"""

STAY_LENGTH_SUMMARY_SQL = _CURRENT_WITH_BOARD + """
SELECT hb, count(*) AS n, CAST(min(los) AS INTEGER) AS min, quantile_cont(los, 0.25) AS q1,
       quantile_cont(los, 0.5) AS median, avg(los) AS mean, quantile_cont(los, 0.75) AS q3,
       CAST(max(los) AS INTEGER) AS max
FROM (SELECT hb, datediff('day', doa, dodis) AS los FROM j WHERE dodis IS NOT NULL) GROUP BY hb
"""

LONGEST_STAYS_SQL = _CURRENT_WITH_BOARD + """
SELECT CAST(row_number() OVER (ORDER BY los DESC, adm_code_id) AS INTEGER) AS rank,
       adm_code_id, chi, doa, dodis, los
FROM (SELECT adm_code_id, chi, doa, dodis, CAST(datediff('day', doa, dodis) AS INTEGER) AS los
      FROM j WHERE dodis IS NOT NULL)
QUALIFY rank <= 10
"""

DEATH_CAUSE_COUNTS_SQL = """
WITH reg AS (
  SELECT chi, arg_min(death_code_id, struct_pack(d := dod, i := death_code_id)) AS death_code_id
  FROM death GROUP BY chi),
main AS (SELECT codes_id, min(upper(trim(codes))) AS cause FROM death_diag WHERE pos = 1 GROUP BY codes_id)
SELECT m.cause, count(*) AS deaths FROM reg r LEFT JOIN main m ON r.death_code_id = m.codes_id
GROUP BY m.cause
"""

MATCHED_DEATH_NUMBERS_SQL = """
WITH wanted(code) AS (VALUES ('C92.0'), ('C92.1'), ('C92.2'), ('C92.3'), ('C92.4'), ('C92.5'),
                             ('C92.7'), ('C92.9')),
ids AS (SELECT DISTINCT codes_id FROM death_diag WHERE upper(trim(codes)) IN (SELECT code FROM wanted)),
hits AS (SELECT DISTINCT chi FROM death WHERE death_code_id IN (SELECT codes_id FROM ids)),
people AS (SELECT chi, min(dod) AS dod, chi IN (SELECT chi FROM hits) AS matched FROM death GROUP BY chi)
SELECT chi, dod, matched,
       CASE WHEN matched THEN row_number() OVER (PARTITION BY matched ORDER BY dod, chi) END AS case_no
FROM people
"""

DIAG_CODE_QUALITY_SQL = """
WITH c AS (
  SELECT 'adm_diag' AS source, codes FROM adm_diag WHERE codes IS NOT NULL
  UNION ALL SELECT 'death_diag', codes FROM death_diag WHERE codes IS NOT NULL),
f AS (
  SELECT source, codes,
    CASE WHEN regexp_full_match(codes, '[A-Z][0-9]{2}(\\.[0-9])?') THEN NULL
         WHEN regexp_matches(codes, '^\\s|\\s$') THEN 'space'
         WHEN regexp_full_match(upper(codes), '[A-Z][0-9]{2}(\\.[0-9])?') THEN 'case'
         WHEN regexp_full_match(codes, '[A-Za-z][0-9]{3}') THEN 'no_dot'
         ELSE 'other' END AS fault
  FROM c)
SELECT source, fault, count(*) AS n_rows, count(DISTINCT codes) AS n_distinct
FROM f WHERE fault IS NOT NULL GROUP BY ALL
"""

EPISODE_CODE_LIST_SQL = """
SELECT codes_id,
       coalesce(array_to_string(list_sort(list_distinct(list(upper(trim(codes))))), ', '), '') AS codes,
       CAST(coalesce(len(list_distinct(list(upper(trim(codes))))), 0) AS INTEGER) AS n_codes
FROM adm_diag GROUP BY codes_id
"""

DIAG_POSITIONS_RENUMBERED_SQL = """
SELECT codes_id, pos, codes,
       CAST(row_number() OVER (PARTITION BY codes_id ORDER BY pos, codes) AS INTEGER) AS rank_pos
FROM (SELECT DISTINCT codes_id, pos, codes FROM adm_diag WHERE codes IS NOT NULL)
"""

PERSON_CONFLICTS_SQL = """
SELECT chi, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(hb) FILTER (WHERE hb IS NOT NULL))), []) AS hb_values,
       coalesce(list_sort(list_distinct(list(sex) FILTER (WHERE sex IS NOT NULL))), []) AS sex_values
FROM person GROUP BY chi
HAVING count(DISTINCT dob) > 1 OR count(DISTINCT sex) <> 1 OR count(DISTINCT hb) <> 1
"""

BOARD_SEX_CROSSTAB_SQL = """
SELECT hb, count(*) FILTER (WHERE sex = 0) AS male, count(*) FILTER (WHERE sex = 1) AS female
FROM (SELECT DISTINCT chi, hb, sex FROM person WHERE hb IS NOT NULL AND sex IS NOT NULL)
GROUP BY hb
"""

ORPHAN_RECORDS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) AS rn
    FROM admission) WHERE rn = 1)
SELECT 'admission' AS source, adm_code_id AS record_id, chi, count(*) AS n_rows
FROM admission SEMI JOIN cur USING (adm_code_id, chi)
WHERE chi NOT IN (SELECT chi FROM person) GROUP BY ALL
UNION ALL
SELECT 'death', death_code_id, chi, count(*) FROM death
WHERE chi NOT IN (SELECT chi FROM person) GROUP BY ALL
"""

DELAYED_DAYS_SQL = """
SELECT year, month, day, count(*) AS n_flights, avg(arr_delay) AS mean_arr_delay,
       avg(dep_delay) AS mean_dep_delay
FROM flight GROUP BY ALL HAVING avg(arr_delay) > 30
"""

DELAY_BOX_STATS_SQL = """
WITH q AS (
  SELECT carrier, origin, count(arr_delay) AS n, quantile_cont(arr_delay, 0.25) AS lower,
         quantile_cont(arr_delay, 0.5) AS middle, quantile_cont(arr_delay, 0.75) AS upper
  FROM flight WHERE arr_delay IS NOT NULL GROUP BY ALL)
SELECT q.carrier, q.origin, q.n, q.lower, q.middle, q.upper,
       min(f.arr_delay) FILTER (WHERE f.arr_delay >= q.lower - 1.5 * (q.upper - q.lower)) AS ymin,
       max(f.arr_delay) FILTER (WHERE f.arr_delay <= q.upper + 1.5 * (q.upper - q.lower)) AS ymax,
       count(*) FILTER (WHERE f.arr_delay < q.lower - 1.5 * (q.upper - q.lower)
                           OR f.arr_delay > q.upper + 1.5 * (q.upper - q.lower)) AS n_outliers
FROM q JOIN flight f ON f.carrier = q.carrier AND f.origin = q.origin AND f.arr_delay IS NOT NULL
GROUP BY ALL
"""

DELAY_TRIMMED_MEAN_SQL = """
SELECT carrier, count(*) AS n, avg(dep_delay) FILTER (WHERE r > g AND r <= n - g) AS trimmed_mean
FROM (SELECT carrier, dep_delay, row_number() OVER (PARTITION BY carrier ORDER BY dep_delay) AS r,
             count(*) OVER (PARTITION BY carrier) AS n,
             floor(count(*) OVER (PARTITION BY carrier) * 0.1) AS g
      FROM flight WHERE dep_delay IS NOT NULL)
GROUP BY carrier
"""

DELAY_RESCALED_SQL = """
SELECT flight_key,
       CASE WHEN max(dep_delay) OVER () <> min(dep_delay) OVER ()
            THEN (dep_delay - min(dep_delay) OVER ()) / (max(dep_delay) OVER () - min(dep_delay) OVER ()) END
         AS dep_delay,
       CASE WHEN max(arr_delay) OVER () <> min(arr_delay) OVER ()
            THEN (arr_delay - min(arr_delay) OVER ()) / (max(arr_delay) OVER () - min(arr_delay) OVER ()) END
         AS arr_delay
FROM flight
"""

DELAY_CENTERED_SQL = """
SELECT flight_key, carrier, dep_delay - avg(dep_delay) OVER (PARTITION BY carrier) AS dep_delay,
       arr_delay - avg(arr_delay) OVER (PARTITION BY carrier) AS arr_delay
FROM flight
"""

FLIGHT_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1,
        quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3,
        CAST(max({c}) AS DOUBLE) AS max, count(*) - count({c}) AS n_null FROM flight"""
    for c in ("year", "month", "day", "flight", "dep_delay", "arr_delay"))

TIDY_PACKED_HEADERS_SQL = """
SELECT area, year, substr(col, 1, 1) AS sex, substr(col, 2) AS age, CAST(n AS BIGINT) AS n
FROM (UNPIVOT tb_counts ON COLUMNS(* EXCLUDE (area, year)) INTO NAME col VALUE n)
"""

# Waiting-time extracts held as lines: headers aligned by name, cells split at '(' and 'to'.
_TIDY_WAITS = """
WITH h AS (
  SELECT file, list_transform(string_split(line, ','), lambda x: trim(x)) AS names
  FROM wait_files WHERE line_no = 1),
b AS (
  SELECT file, line_no, string_split(line, ',') AS f FROM wait_files
  WHERE line_no > 1 AND trim(line) <> ''),
c AS (
  SELECT file, trim(f[1]) AS age_sex, names[i] AS region, f[i] AS cell FROM (
    SELECT b.file, b.f, h.names, unnest(generate_series(2, len(h.names))) AS i
    FROM b JOIN h USING (file))),
p AS (
  SELECT file, age_sex, region, regexp_split_to_array(cell, '\\(|to') AS pieces FROM c),
tidy AS (
  SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS site,
         CAST(regexp_extract(file, 'yr([0-9]{4})', 1) AS INTEGER) AS year,
         split_part(age_sex, '_', 1) AS age,
         CASE WHEN strpos(age_sex, '_') > 0 THEN substr(age_sex, strpos(age_sex, '_') + 1) END AS sex,
         region,
         TRY_CAST(nullif(regexp_extract(regexp_replace(pieces[1], '[,\\s]', '', 'g'), '-?[0-9]*\\.?[0-9]+', 0), '') AS DOUBLE) AS q50,
         TRY_CAST(nullif(regexp_extract(regexp_replace(pieces[2], '[,\\s]', '', 'g'), '-?[0-9]*\\.?[0-9]+', 0), '') AS DOUBLE) AS q25,
         TRY_CAST(nullif(regexp_extract(regexp_replace(pieces[3], '[,\\s]', '', 'g'), '-?[0-9]*\\.?[0-9]+', 0), '') AS DOUBLE) AS q75
  FROM p)
"""

TIDY_WAITS_SQL = _TIDY_WAITS + "SELECT * FROM tidy"

WAITS_SUM_BY_REGION_SEX_SQL = _TIDY_WAITS + """
SELECT region, sex, sum(q50) AS q50, sum(q25) AS q25, sum(q75) AS q75 FROM tidy GROUP BY ALL
"""

WAITS_MEDIAN_BY_YEAR_SQL = _TIDY_WAITS + """
SELECT year, region, sex, median(q50) AS q50, median(q25) AS q25, median(q75) AS q75 FROM tidy GROUP BY ALL
"""

WAIT_FILE_PROFILE_SQL = """
SELECT file, count(*) FILTER (WHERE line_no > 1) AS n_rows,
       CAST(len(string_split(max(line) FILTER (WHERE line_no = 1), ',')) AS INTEGER) AS n_cols,
       array_to_string(list_transform(string_split(max(line) FILTER (WHERE line_no = 1), ','), lambda x: trim(x)), ',')
         AS header,
       max(line) FILTER (WHERE line_no = 2) AS first_row
FROM wait_files GROUP BY file
"""

TIDY_WEATHER_SQL = """
WITH long AS (
  SELECT id, year, month, lower(trim(element)) AS element, CAST(substr(d, 2) AS INTEGER) AS day,
         TRY_CAST(nullif(regexp_extract(regexp_replace(txt, '[,\\s]', '', 'g'), '-?[0-9]*\\.?[0-9]+', 0), '')
                  AS DOUBLE) AS v
  FROM (UNPIVOT weather ON d1, d2, d3, d4, d5, d6, d7 INTO NAME d VALUE txt))
SELECT id, year, month, day, max(v) FILTER (WHERE element = 'tmax') AS tmax,
       max(v) FILTER (WHERE element = 'tmin') AS tmin, max(v) FILTER (WHERE element = 'prcp') AS prcp
FROM long WHERE v IS NOT NULL GROUP BY ALL
"""

# Pooled incidence per board over every stratum of the window, with Byar's limits.
INCIDENCE_BY_BOARD_SQL = _cohort() + """,
rz AS (
  SELECT p.hb, p.n, coalesce(c.events, 0) AS events
  FROM population p LEFT JOIN cnt c USING (hb, age, sex, year)
  WHERE p.age <= 12 AND p.year >= 1995),
b AS (SELECT hb, sum(events)::DOUBLE AS o, sum(n) AS person_years FROM rz GROUP BY hb)
SELECT hb, CAST(o AS BIGINT) AS events, person_years, 100000.0 * o / person_years AS rate,
       CASE WHEN o > 0 THEN o * pow(1 - 1 / (9 * o) - 1.96 / (3 * sqrt(o)), 3) ELSE 0 END
         * 100000.0 / person_years AS lci,
       (o + 1) * pow(1 - 1 / (9 * (o + 1)) + 1.96 / (3 * sqrt(o + 1)), 3) * 100000.0 / person_years AS uci
FROM b
"""

# Wanted-code rows by table and position: rows, distinct code ids and share of the table's rows.
CODE_POSITION_COUNTS_SQL = """
WITH wanted(code) AS (VALUES ('C92.0'), ('C92.1'), ('C92.2'), ('C92.3'), ('C92.4'), ('C92.5'),
                             ('C92.7'), ('C92.9')),
r AS (
  SELECT 'adm_diag' AS source, pos, codes_id FROM adm_diag
  WHERE upper(trim(codes)) IN (SELECT code FROM wanted)
  UNION ALL
  SELECT 'death_diag', pos, codes_id FROM death_diag
  WHERE upper(trim(codes)) IN (SELECT code FROM wanted)),
g AS (SELECT source, pos, count(*) AS n_rows, count(DISTINCT codes_id) AS n_records
      FROM r GROUP BY source, pos)
SELECT source, pos, n_rows, n_records, n_rows / sum(n_rows) OVER (PARTITION BY source) AS share FROM g
"""

SURVIVAL_AFTER_ADMISSION_SQL = _cohort() + """,
boards AS (SELECT chi, min(hb) AS hb FROM person GROUP BY chi HAVING count(DISTINCT hb) = 1),
times AS (
  SELECT hb, coalesce(d.dod <= DATE '2016-01-01', false) AS died,
         greatest(0, datediff('day', i.dodis, CASE WHEN d.dod <= DATE '2016-01-01' THEN d.dod ELSE DATE '2016-01-01' END)) AS day
  FROM idx i JOIN boards USING (chi) LEFT JOIN first_death d USING (chi) WHERE i.dodis IS NOT NULL),
days AS (
  SELECT hb, day, count(*) FILTER (died) AS n_deaths,
         (SELECT count(*) FROM times s WHERE s.hb = t.hb AND s.day >= t.day) AS n_risk
  FROM times t GROUP BY hb, day)
SELECT hb, CAST(day AS INTEGER) AS day, n_risk, n_deaths,
       product(1 - n_deaths / n_risk) OVER (PARTITION BY hb ORDER BY day) AS survival
FROM days WHERE n_deaths > 0
"""

STANDARDISED_RATES_SQL = _cohort() + """,
strata AS (
  SELECT p.*, coalesce(c.events, 0) AS events FROM population p LEFT JOIN cnt c USING (hb, age, sex, year)
  WHERE p.age <= 12 AND p.year >= 1995),
shares AS (SELECT age, sex, sum(n) / (SELECT sum(n) FROM strata) AS share FROM strata GROUP BY age, sex)
SELECT hb, year, CAST(sum(events) AS BIGINT) AS events, sum(n) AS person_years,
       100000 * sum(events) / sum(n) AS crude_rate, 100000 * sum(share * events / n) AS rate,
       100000 * sqrt(sum(share * share * events / (n * n))) AS std_error
FROM strata JOIN shares USING (age, sex) GROUP BY hb, year
"""

INCIDENCE_BY_CATEGORY_SQL = """
WITH categories AS (
  SELECT DISTINCT split_part(line, ',', 1) AS category FROM code_dict_lines
  WHERE line_no >= 8 AND length(split_part(line, ',', 1)) = 3 AND starts_with(line, 'C')),
cur AS (
  SELECT * FROM admission QUALIFY row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) = 1),
found AS (
  SELECT DISTINCT category, codes_id FROM adm_diag JOIN categories ON starts_with(upper(trim(codes)), category)
  WHERE pos BETWEEN 1 AND 4),
idx AS (
  SELECT category, chi, dodis FROM cur JOIN found ON adm_code_id = codes_id
  QUALIFY row_number() OVER (PARTITION BY category, chi ORDER BY cis, episode, adm_code_id) = 1),
dead AS (
  SELECT DISTINCT category, chi FROM death JOIN death_diag ON death_code_id = codes_id
  JOIN categories ON starts_with(upper(trim(codes)), category)),
first_death AS (SELECT chi, min(dod) AS dod FROM death GROUP BY chi),
ev AS (
  SELECT category, chi, min(day) AS do_event FROM (
    SELECT category, chi, dodis AS day FROM idx UNION ALL SELECT category, chi, dod FROM dead JOIN first_death USING (chi))
  WHERE day IS NOT NULL GROUP BY ALL),
pers AS (
  SELECT chi, min(dob) AS dob, min(sex) AS sex, min(hb) AS hb FROM person GROUP BY chi
  HAVING count(DISTINCT dob) = 1 AND count(DISTINCT sex) = 1 AND count(DISTINCT hb) = 1),
pop AS (SELECT * FROM population WHERE age <= 12 AND year >= 1995),
cases AS (
  SELECT category, hb, count(*) AS events FROM (
    SELECT category, hb, sex, CAST(round(datediff('day', dob, do_event) / 365.25) AS INTEGER) AS age,
           CAST(year(do_event) AS INTEGER) AS year FROM ev JOIN pers USING (chi))
  SEMI JOIN pop USING (hb, sex, age, year) GROUP BY ALL)
SELECT category, hb, coalesce(events, 0) AS events, person_years, 100000 * coalesce(events, 0) / person_years AS rate
FROM (SELECT category, hb, sum(n) AS person_years FROM pop, categories GROUP BY ALL) LEFT JOIN cases USING (category, hb)
"""

LINKED_PERSON_RECORDS_SQL = """
WITH pers AS (
  SELECT chi, CASE WHEN count(DISTINCT dob) = 1 THEN min(dob) END AS dob, CASE WHEN count(DISTINCT sex) = 1 THEN min(sex) END AS sex,
         CASE WHEN count(DISTINCT hb) = 1 THEN min(hb) END AS hb
  FROM person GROUP BY chi),
cur AS (
  SELECT * FROM admission QUALIFY row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) = 1),
stays AS (
  SELECT chi, count(DISTINCT cis) AS n_stays, count(*) AS n_episodes, min(doa) AS first_doa, max(dodis) AS last_dodis
  FROM cur GROUP BY chi),
codes AS (
  SELECT chi, list_sort(list(DISTINCT upper(trim(codes)))) AS codes FROM cur JOIN adm_diag ON adm_code_id = codes_id
  WHERE trim(codes) <> '' GROUP BY chi),
deaths AS (SELECT chi, min(dod) AS dod FROM death GROUP BY chi),
death_codes AS (
  SELECT chi, list_sort(list(DISTINCT upper(trim(codes)))) AS death_codes FROM death JOIN death_diag ON death_code_id = codes_id
  WHERE trim(codes) <> '' GROUP BY chi)
SELECT chi, dob, sex, hb, coalesce(n_stays, 0) AS n_stays, coalesce(n_episodes, 0) AS n_episodes, first_doa, last_dodis,
       coalesce(codes, []) AS codes, dod, coalesce(death_codes, []) AS death_codes
FROM pers LEFT JOIN stays USING (chi) LEFT JOIN codes USING (chi) LEFT JOIN deaths USING (chi) LEFT JOIN death_codes USING (chi)
"""

READMISSIONS_SQL = """
WITH ep AS (
  SELECT chi, doa, dodis FROM (
    SELECT * FROM admission QUALIFY row_number() OVER (PARTITION BY adm_code_id ORDER BY loaded_at DESC) = 1)
  WHERE dodis >= doa),
starts AS (
  SELECT DISTINCT chi, doa FROM ep e
  WHERE NOT EXISTS (SELECT 1 FROM ep o WHERE o.chi = e.chi AND o.doa < e.doa AND o.dodis >= e.doa)),
ends AS (
  SELECT DISTINCT chi, dodis FROM ep e
  WHERE NOT EXISTS (SELECT 1 FROM ep o WHERE o.chi = e.chi AND o.doa <= e.dodis AND o.dodis > e.dodis)),
later AS (
  SELECT e.chi, e.dodis, min(s.doa) AS following FROM ends e LEFT JOIN starts s ON s.chi = e.chi AND s.doa > e.dodis GROUP BY ALL),
boards AS (SELECT chi, min(hb) AS hb FROM person GROUP BY chi HAVING count(DISTINCT hb) = 1)
SELECT coalesce(hb, 'Unknown') AS hb, CAST(year(dodis) AS INTEGER) AS year, count(*) AS discharges,
       count(*) FILTER (datediff('day', dodis, following) <= 30) AS readmissions,
       100.0 * count(*) FILTER (datediff('day', dodis, following) <= 30) / count(*) AS percent
FROM later LEFT JOIN boards USING (chi) WHERE dodis <= DATE '2015-12-02' GROUP BY ALL
"""


def _study(name: str, positions: str = "1, 2, 3, 4", without: str = "", first_episodes: bool = False) -> tuple[str, str]:
    """Cases and index admissions of one case definition."""
    steps = _cohort(positions).replace("FROM wanted", f"FROM wanted WHERE code <> '{without}'")
    if first_episodes:
        steps = steps.replace("episodes AS (SELECT * FROM cur WHERE", "episodes AS (SELECT * FROM cur WHERE episode = 1 AND")
    cases = f"""({steps} SELECT '{name}' AS definition, chi, hb FROM ev JOIN pers USING (chi)
      JOIN population n USING (hb, sex)
      WHERE n.age = round(datediff('day', dob, do_event) / 365.25) AND n.year = year(do_event) AND n.age <= 12 AND n.year >= 1995)"""
    return cases, f"({steps} {_FLAGS} SELECT '{name}' AS definition, count(*) AS admissions, sum(death_30_day) AS deaths FROM flags)"


_STUDIES = [_study("base"), _study("positions_1_2", "1, 2"), _study("first_episodes", first_episodes=True),
            *[_study(f"drp_C92.{k}", without=f"C92.{k}") for k in (0, 1, 2, 3, 4, 5, 7, 9)]]

COMPARE_CASE_DEFINITIONS_SQL = f"""
WITH cases AS ({" UNION ALL ".join(c for c, _ in _STUDIES)}),
fatality AS ({" UNION ALL ".join(f for _, f in _STUDIES)}),
years AS (SELECT sum(n) FILTER (hb = 'Lothian') AS board, sum(n) FILTER (hb <> 'Lothian') AS rest
          FROM population WHERE age <= 12 AND year >= 1995),
base AS (SELECT chi FROM cases WHERE definition = 'base'),
counts AS (
  SELECT f.definition, admissions, coalesce(deaths, 0) AS deaths, count(c.chi) AS events,
         count(*) FILTER (c.hb = 'Lothian') AS board, count(*) FILTER (c.hb <> 'Lothian') AS rest,
         count(*) FILTER (c.chi NOT IN (SELECT chi FROM base)) AS gained,
         (SELECT count(*) FROM base) - count(*) FILTER (c.chi IN (SELECT chi FROM base)) AS lost
  FROM fatality f LEFT JOIN cases c USING (definition) GROUP BY ALL)
SELECT definition, admissions, CAST(deaths AS BIGINT) AS deaths, events, 100000.0 * c.board / y.board AS rate_board,
       100000.0 * c.rest / y.rest AS rate_rest, (c.board / y.board) / nullif(c.rest / y.rest, 0) AS rate_ratio, gained, lost
FROM counts c, years y
"""

NOWCAST_ADMISSIONS_SQL = """
WITH episodes AS (
  SELECT adm_code_id, min(loaded_at) AS loaded, CAST(date_trunc('month', arg_min(doa, loaded_at)) AS DATE) AS month
  FROM admission GROUP BY adm_code_id),
delays AS (
  SELECT month, datediff('month', month, DATE '2016-01-01') - 1 AS age, loaded < TIMESTAMP '2016-01-01' AS known,
         greatest(0, datediff('month', month, CAST(loaded AS TIMESTAMP))) AS delay
  FROM episodes WHERE month < DATE '2016-01-01'),
steps AS (SELECT unnest(range((SELECT max(age) FROM delays))) AS d),
growth AS (
  SELECT d, coalesce(count(*) FILTER (delay <= d + 1) / nullif(count(*) FILTER (delay <= d), 0), 1) AS growth
  FROM steps LEFT JOIN delays ON known AND age > d GROUP BY d)
SELECT month, CAST(age AS INTEGER) AS age, count(*) FILTER (known) AS known,
       count(*) FILTER (known) * coalesce((SELECT product(growth) FROM growth WHERE d >= delays.age), 1) AS expected, count(*) AS final
FROM delays GROUP BY month, age
"""
