"""Jobs against their reference SQL on the shipped tables and on the odd-row copy."""

import os

import pytest

from cohortkit import jobs
from cohortkit.plans import reference_sql as sql
from tests.compare import assert_same_rows

CASES = {
    "admission_current": sql.ADMISSION_CURRENT_SQL,
    "stream_admission_current": sql.ADMISSION_CURRENT_SQL,
    "death_registry": sql.DEATH_REGISTRY_SQL,
    "find_codes": sql.FIND_CODES_SQL,
    "match_admissions": sql.MATCH_ADMISSIONS_SQL,
    "match_deaths": sql.MATCH_DEATHS_SQL,
    "index_admission": sql.INDEX_ADMISSION_SQL,
    "incident_events": sql.INCIDENT_EVENTS_SQL,
    "stratified_counts": sql.STRATIFIED_COUNTS_SQL,
    "incidence_rates": sql.INCIDENCE_RATES_SQL,
    "stream_incidence_rates": sql.INCIDENCE_RATES_SQL,
    "incidence_rates_with_zeros": sql.INCIDENCE_RATES_WITH_ZEROS_SQL,
    "incidence_positions_1_2": sql.INCIDENCE_POSITIONS_1_2_SQL,
    "incidence_by_board": sql.INCIDENCE_BY_BOARD_SQL,
    "code_position_counts": sql.CODE_POSITION_COUNTS_SQL,
    "event_source_share": sql.EVENT_SOURCE_SHARE_SQL,
    "episodes_to_stays": sql.EPISODES_TO_STAYS_SQL,
    "index_first_episode_only": sql.INDEX_FIRST_EPISODE_ONLY_SQL,
    "case_fatality": sql.CASE_FATALITY_SQL,
    "case_fatality_by_group": sql.CASE_FATALITY_BY_GROUP_SQL,
    "admissions_by_board_year": sql.ADMISSIONS_BY_BOARD_YEAR_SQL,
    "stay_length_summary": sql.STAY_LENGTH_SUMMARY_SQL,
    "longest_stays": sql.LONGEST_STAYS_SQL,
    "death_cause_counts": sql.DEATH_CAUSE_COUNTS_SQL,
    "matched_death_numbers": sql.MATCHED_DEATH_NUMBERS_SQL,
    "diag_code_quality": sql.DIAG_CODE_QUALITY_SQL,
    "episode_code_list": sql.EPISODE_CODE_LIST_SQL,
    "diag_positions_renumbered": sql.DIAG_POSITIONS_RENUMBERED_SQL,
    "person_conflicts": sql.PERSON_CONFLICTS_SQL,
    "board_sex_crosstab": sql.BOARD_SEX_CROSSTAB_SQL,
    "orphan_records": sql.ORPHAN_RECORDS_SQL,
    "compare_case_definitions": sql.COMPARE_CASE_DEFINITIONS_SQL,
    "nowcast_admissions": sql.NOWCAST_ADMISSIONS_SQL,
    "survival_after_admission": sql.SURVIVAL_AFTER_ADMISSION_SQL,
    "standardised_rates": sql.STANDARDISED_RATES_SQL,
    "incidence_by_category": sql.INCIDENCE_BY_CATEGORY_SQL,
    "linked_person_records": sql.LINKED_PERSON_RECORDS_SQL,
    "stream_case_fatality": sql.CASE_FATALITY_BY_GROUP_SQL,
    "readmissions": sql.READMISSIONS_SQL,
    "delayed_days": sql.DELAYED_DAYS_SQL,
    "delay_box_stats": sql.DELAY_BOX_STATS_SQL,
    "delay_trimmed_mean": sql.DELAY_TRIMMED_MEAN_SQL,
    "delay_rescaled": sql.DELAY_RESCALED_SQL,
    "delay_centered": sql.DELAY_CENTERED_SQL,
    "flight_column_summary": sql.FLIGHT_COLUMN_SUMMARY_SQL,
    "tidy_packed_headers": sql.TIDY_PACKED_HEADERS_SQL,
    "tidy_waits": sql.TIDY_WAITS_SQL,
    "stream_tidy_waits": sql.TIDY_WAITS_SQL,
    "waits_sum_by_region_sex": sql.WAITS_SUM_BY_REGION_SEX_SQL,
    "waits_median_by_year": sql.WAITS_MEDIAN_BY_YEAR_SQL,
    "wait_file_profile": sql.WAIT_FILE_PROFILE_SQL,
    "tidy_weather": sql.TIDY_WEATHER_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, CASES[name], root)
