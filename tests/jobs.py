"""Job name -> library function, for the tests."""

from cohortlab.plans import approx, attempts, audit, courses, ingest, quality, risk, scores, status, students, timeline
from cohortlab.streaming import attempts as attempt_streams
from cohortlab.streaming import bursts as burst_streams
from cohortlab.streaming import status as status_streams

JOBS = {
    "course_pass_rates": attempts.course_pass_rates,
    "department_term_load": attempts.department_term_load,
    "retention_by_cohort": students.retention_by_cohort,
    "repeat_attempts": attempts.repeat_attempts,
    "overrun_by_programme": students.overrun_by_programme,
    "online_term_performance": scores.online_term_performance,
    "top_failed_courses": attempts.top_failed_courses,
    "withdrawal_rate_by_term": attempts.withdrawal_rate_by_term,
    "resit_outcomes": attempts.resit_outcomes,
    "grade_histogram_by_course": attempts.grade_histogram_by_course,
    "ingest_student_register": ingest.ingest_student_register,
    "ingest_course_attempts": ingest.ingest_course_attempts,
    "status_events_clean": status.status_events_clean,
    "status_history_intervals": status.status_history_intervals,
    "late_postings_report": quality.late_postings_report,
    "orphan_attempts": quality.orphan_attempts,
    "normalize_column_names": quality.normalize_column_names,
    "duplicate_report": quality.duplicate_report,
    "null_report": quality.null_report,
    "drop_columns": students.drop_columns,
    "cohort_report": students.cohort_report,
    "cohort_filter": students.cohort_filter,
    "data_quality_scorecard": quality.data_quality_scorecard,
    "catalog_conformance": quality.catalog_conformance,
    "unknown_outcomes_report": quality.unknown_outcomes_report,
    "duration_overrun_flag": students.duration_overrun_flag,
    "nearby_city_flag": students.nearby_city_flag,
    "fill_entrance_exam": students.fill_entrance_exam,
    "completion_pct": students.completion_pct,
    "age_at_admission": students.age_at_admission,
    "parse_timestamps": students.parse_timestamps,
    "outcome_group": attempts.outcome_group,
    "pass_margin": attempts.pass_margin,
    "resit_flag": attempts.resit_flag,
    "student_feature_table": students.student_feature_table,
    "approx_distinct_students_per_course": approx.approx_distinct_students_per_course,
    "approx_grade_quantiles_by_course": approx.approx_grade_quantiles_by_course,
    "status_transition_matrix": status.status_transition_matrix,
    "time_to_degree": status.time_to_degree,
    "nearby_city_comparison": scores.nearby_city_comparison,
    "enem_cohort_score_comparison": scores.enem_cohort_score_comparison,
    "dropout_risk_model": risk.dropout_risk_model,
    "term_outcome_counts": timeline.term_outcome_counts,
    "term_department_counts": timeline.term_department_counts,
    "term_kind_counts": timeline.term_kind_counts,
    "term_mean": timeline.term_mean,
    "running_score": timeline.running_score,
    "attempt_feature_table": scores.attempt_feature_table,
    "student_term_summary": scores.student_term_summary,
    "final_running_score": scores.final_running_score,
    "cohort_score_ranking": scores.cohort_score_ranking,
    "term_timeline": timeline.term_timeline,
    "attach_admission": timeline.attach_admission,
    "term_code": timeline.term_code_table,
    "online_term_tag": timeline.online_term_tag,
    "fold_special_terms": timeline.fold_special_terms,
    "term_ordinal": timeline.term_ordinal,
    "attended_term_count": students.attended_term_count,
    "term_enrolment_counts": attempts.term_enrolment_counts,
    "admission_conflicts": quality.admission_conflicts,
    "invalid_term_rows": quality.invalid_term_rows,
    "first_attempt_pass_rates": attempts.first_attempt_pass_rates,
    "term_gap_report": students.term_gap_report,
    "cohort_survival_by_status": status.cohort_survival_by_status,
    "course_timing_effect": scores.course_timing_effect,
    "admission_factor_correlation": scores.admission_factor_correlation,
    "attempt_correction_log": audit.attempt_correction_log,
    "course_blocking_impact": courses.course_blocking_impact,
    "course_pair_outcomes": courses.course_pair_outcomes,
    "course_sequence_effect": courses.course_sequence_effect,
    "degree_progress_audit": audit.degree_progress_audit,
    "register_reconciliation": audit.register_reconciliation,
    "posting_bursts": burst_streams.posting_bursts,
    "next_term_demand": courses.next_term_demand,
    "prerequisite_levels": courses.prerequisite_levels,
    "status_at_attempt": status.status_at_attempt,
    "time_to_leaving": status.time_to_leaving,
    "current_status_upsert": status.current_status_table,
    "attempts_stream_current": attempt_streams.attempts_stream_current,
    "attempts_stream_course_stats": attempt_streams.attempts_stream_course_stats,
    "status_stream_daily_counts": status_streams.status_stream_daily_counts,
}
