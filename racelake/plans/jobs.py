"""Ready-to-run jobs: each takes a session and the folder of input tables and returns
a DataFrame (lazy unless the job must write a layer first).

The input folder holds race_results, result_lines, country_codes and
country_codes_old as `<name>.parquet`. Jobs that write (silver, fact, typed lines)
put their tables in a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import athletes as AT
from ..operators import audits as A
from ..operators import cleaning as C
from ..operators import countries as CC
from ..operators import editions as E
from ..operators import marts as MT
from ..operators import overlaps as O
from ..operators import parsed_values as V
from ..operators import profiling as PR
from ..operators import questions as Q
from ..operators import ratings as RT
from ..operators import resolution as R
from ..operators import star as ST
from ..session import new_work_folder, temporary_table
from ..sources import files as FL
from ..sources import result_lines as RL
from ..sources import tables as T
from ..streaming.layers import update_fact
from ..streaming.sinks import refresh_table
from .gold import Star, build_star
from .silver import kept_results, silver_results as build_silver


# ------------------------------------------------------------------ inputs


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.race_results(spark, tables_dir)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CC.country_lookup(T.current_codes(spark, tables_dir), T.historical_codes(spark, tables_dir))


def _known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CC.known_codes(T.current_codes(spark, tables_dir), T.historical_codes(spark, tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_silver(
        _raw(spark, tables_dir), T.current_codes(spark, tables_dir), T.historical_codes(spark, tables_dir)
    )


def _stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once to the shared folder and read back, so the fact and every
    dimension read stored rows instead of re-parsing the raw feed."""
    return temporary_table(spark, _silver(spark, tables_dir), "silver_results")


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """df written as a table in a fresh work folder and read back."""
    return temporary_table(spark, df, name)


def _star(spark: SparkSession, tables_dir: str) -> Star:
    """Fact and dimensions over silver stored once in the shared folder; the fact and
    the dimensions a query reads are computed from the stored rows in its plan."""
    return build_star(_stored_silver(spark, tables_dir))


def _mart_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _star(spark, tables_dir).mart_distance(), "mart_distance")


# ------------------------------------------------------------- raw audits


def audit_gender_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_gender_category(_raw(spark, tables_dir))


def audit_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_year_mismatch(_raw(spark, tables_dir))


def audit_year_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_year_match(_raw(spark, tables_dir))


def audit_unit_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_unit_mismatch(_raw(spark, tables_dir))


def audit_stage_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_stage_races(_raw(spark, tables_dir))


def audit_age_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_age_outliers(_raw(spark, tables_dir))


def audit_unparsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_unparsed_dates(_raw(spark, tables_dir))


def audit_short_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_short_races(_raw(spark, tables_dir))


def audit_suspect_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_suspect_codes(_raw(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeated_rows(_raw(spark, tables_dir))


def landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.landing_delay(_raw(spark, tables_dir))


def athlete_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, since its tasks hold every athlete's races at once and so have to be small."""
    return temporary_table(spark, _star(spark, tables_dir).athlete_career(), "athlete_career", small_tasks=True)


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rejection_counts(_raw(spark, tables_dir))


# --------------------------------------------------------------- countries


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lookup(spark, tables_dir)


def known_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _known(spark, tables_dir)


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CC.unmatched_codes(_raw(spark, tables_dir), _known(spark, tables_dir))


def unmatched_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CC.unmatched_code_counts(_raw(spark, tables_dir), _known(spark, tables_dir))


def suggest_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CC.suggested_countries(_raw(spark, tables_dir), _known(spark, tables_dir), _lookup(spark, tables_dir))


def resolve_athlete_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.athlete_country_names(_raw(spark, tables_dir), _lookup(spark, tables_dir))


def resolve_event_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.event_country_names(_raw(spark, tables_dir), _lookup(spark, tables_dir))


# ---------------------------------------------------------- silver and gold


def silver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written to the shared folder, returned as the stored table."""
    return _stored_silver(spark, tables_dir)


def fct_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact appended by its stream over stored silver; returned as stored."""
    work = new_work_folder(spark, "fact")
    silver_path = f"{work}/silver_results"
    refresh_table(_silver(spark, tables_dir), silver_path)
    fact_path = f"{work}/fct_result"
    update_fact(spark, silver_path, fact_path, f"{work}/_checkpoints/fct_result")
    return spark.read.parquet(fact_path)


def dim_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, ST.dim_event(_silver(spark, tables_dir)), "dim_event")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, ST.dim_date(_silver(spark, tables_dir)), "dim_date")


def dim_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, ST.dim_athlete(_silver(spark, tables_dir)), "dim_athlete")


def mart_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_distance(spark, tables_dir)


def mart_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _star(spark, tables_dir).mart_length(), "mart_length")


def mart_athlete_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _star(spark, tables_dir).mart_athlete_year(), "mart_athlete_year")


def event_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).event_star()


def athlete_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).athlete_star()


def results_after_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).results_after_year(2023)


def athletes_by_gender_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.athletes_by_gender(_silver(spark, tables_dir))


# Ages that the outlier audit takes for plausible; distance and speed stay as they are.
NARROWER_AGES = C.Limits(youngest=18, oldest=80)


def preview_rule_change(spark: SparkSession, tables_dir: str, limits: C.Limits = NARROWER_AGES) -> DataFrame:
    """Rows of the distance mart that other cleaning limits would change, remove or add.
    Both versions are built apart from the stored layers, which stay as they are. Results are
    cleaned once, by limits wide enough for both, and each version takes its rows from there."""
    inputs = _raw(spark, tables_dir), T.current_codes(spark, tables_dir), T.historical_codes(spark, tables_dir)
    silver = _stored(spark, build_silver(*inputs, limits=C.widest(C.PRESENT_LIMITS, limits)), "silver-of-both-limits")
    present, planned = (build_star(C.keep_within(silver, each)).mart_distance() for each in (C.PRESENT_LIMITS, limits))
    return MT.mart_changes(present, planned)


# ------------------------------------------------------ editions and athletes


def _finishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finisher's best performance, stored since placings and records read it twice."""
    return _stored(spark, E.finishers(kept_results(_raw(spark, tables_dir))), "finishers")


def _kept_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned results with all that tells resent copies."""
    return kept_results(_raw(spark, tables_dir), ["athlete_average_speed", "loaded_at"])


def edition_placings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.edition_placings(_finishers(spark, tables_dir))


def record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.record_progression(_finishers(spark, tables_dir))


def performance_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.performance_by_age(E.distinct_measures(_kept_with_copies(spark, tables_dir), E.AGE_COLUMNS))


def edition_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.edition_revisions(E.distinct_results(_kept_with_copies(spark, tables_dir)))


def merged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.merged_events(kept_results(_raw(spark, tables_dir)))


def edition_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.edition_completeness(_raw(spark, tables_dir))


def athlete_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.athlete_affiliations(_raw(spark, tables_dir))


def athlete_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AT.athlete_retention(kept_results(_raw(spark, tables_dir)))


def athlete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.athlete_ratings(_finishers(spark, tables_dir))


def predict_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.predicted_performances(_finishers(spark, tables_dir))


def related_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.related_races(_raw(spark, tables_dir))


def club_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.club_spellings(_raw(spark, tables_dir))


# ------------------------------------------------------------ mart questions


def distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distance_distribution(_mart_distance(spark, tables_dir))


def top_host_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.top_host_countries(_mart_distance(spark, tables_dir), 5)


def races_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.races_per_year(_mart_distance(spark, tables_dir))


def races_per_year_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.races_per_year(_mart_distance(spark, tables_dir), since_year=2015)


def mart_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.mart_head(_mart_distance(spark, tables_dir), 5)


# -------------------------------------------------------------------- keys


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.date_keys(_raw(spark, tables_dir))


def event_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.event_keys(_raw(spark, tables_dir))


def athlete_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.athlete_keys(_raw(spark, tables_dir), _lookup(spark, tables_dir))


def result_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.result_keys(_silver(spark, tables_dir))


# ------------------------------------------------------------------ filters


def keep_matching_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_matching_units(_raw(spark, tables_dir))


def keep_ultra_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    sized = C.with_parsed_text(raw, "event_distance_length", C.SIZE_PARSERS)
    return sized.filter(C.ultra_distance()).select(*raw.columns)


def keep_plausible_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_plausible_age(_raw(spark, tables_dir))


def keep_consistent_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_consistent_gender(_raw(spark, tables_dir))


def keep_plausible_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    measured = (
        C.with_parsed_text(raw, "event_distance_length", C.SIZE_PARSERS)
        .transform(C.with_performance)
        .filter(C.positive_measures())
        .transform(C.with_average_speed)
        .filter(C.plausible_speed())
    )
    return measured.select(*raw.columns, "athlete_avg_speed")


# ------------------------------------------------------------ parse reviews


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    own = spark.createDataFrame([(c,) for c in raw.columns], "original_name string")
    from_files = RL.header_names(T.result_lines(spark, tables_dir))
    return V.normalized_headers(own.unionByName(from_files))


def parse_race_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.parsed_race_sizes(_raw(spark, tables_dir))


def parse_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.parsed_performances(_raw(spark, tables_dir))


def split_event_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.split_event_labels(_raw(spark, tables_dir))


def parse_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.parsed_date_ranges(_raw(spark, tables_dir))


def athlete_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.athlete_ages(_raw(spark, tables_dir))


def consistent_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.gender_consistency(_raw(spark, tables_dir))


def average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.average_speeds(_raw(spark, tables_dir))


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fill_unknown(_raw(spark, tables_dir))


# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.table_shape({name: T.read_table(spark, tables_dir, name) for name in T.INPUT_TABLES})


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.numeric_summary(_raw(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.null_counts(_raw(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.distinct_counts(_raw(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.column_profile(_raw(spark, tables_dir))


def age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.age_summary(_raw(spark, tables_dir))


def birth_year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.birth_year_histogram(_raw(spark, tables_dir))


def value_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.value_length_histogram(_raw(spark, tables_dir), "athlete_year_of_birth")


def athletes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.athletes_by_gender(_raw(spark, tables_dir))


def top_athlete_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_values(_raw(spark, tables_dir), "athlete_country", 10, count_name="times_represented")


def top_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_ages(_raw(spark, tables_dir), 5)


def top_race_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_values(_raw(spark, tables_dir), "event_distance_length", 10)


def top_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_values(_raw(spark, tables_dir), "athlete_club", 5)


def rarest_performances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_values(_raw(spark, tables_dir), "athlete_performance", 5, rarest=True)


def rarest_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_values(_raw(spark, tables_dir), "athlete_club", 5, rarest=True)


def athlete_club_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.athlete_club_pairs(_raw(spark, tables_dir), 5)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.preview(_raw(spark, tables_dir))


# ------------------------------------------------------------- landed text


def read_results_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw text lines, written with their quarantine."""
    work = new_work_folder(spark, "typed-lines")
    return RL.load_result_lines(spark, T.result_lines(spark, tables_dir), f"{work}/result_lines")


def infer_results_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.inferred_types(T.result_lines(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.landing_inventory(_raw(spark, tables_dir), T.result_lines(spark, tables_dir))


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time and speed per fixed-distance race edition (the distance mart)."""
    return _mart_distance(spark, tables_dir)

