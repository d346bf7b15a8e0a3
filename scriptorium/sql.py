"""Check SQL for DuckDB, by job name, over the tables registered as views under their names.

Only jobs whose result SQL can state exactly have an entry: loads whose new
keys are open, estimates and stream state are checked by properties instead.
"""

from __future__ import annotations

from scriptorium import jobs
from scriptorium.operators import articles, audits, authors, checks, keys, people, reports, runs, works
from scriptorium.plans import clean, extract


def oracle_queries() -> dict[str, str]:
    return {
        "check_unique": checks.REPEATED_ARTICLE_KEYS_SQL,
        "check_foreign_key": checks.ORPHAN_FOREIGN_KEYS_SQL,
        "article_dimension_keys": articles.DIMENSION_KEYS_SQL,
        "issn_split": articles.TYPED_ISSNS_SQL,
        "failed_batches": runs.FAILED_BATCHES_SQL,
        "join_titles": articles.TITLE_TEXTS_SQL,
        "parse_dates": articles.WORK_DATES_SQL,
        "subject_slug": jobs.JOURNAL_SLUGS_SQL,
        "batch_labels": runs.RUN_LABELS_SQL,
        "day_of_week": runs.RUN_WEEKDAYS_SQL,
        "article_anti_join": articles.NEW_CANDIDATE_ARTICLES_SQL,
        "surrogate_keys": keys.STAGED_AUTHOR_KEYS_SQL,
        "check_not_null": authors.MISSING_NAMES_SQL,
        "extract_works": extract.EXTRACTED_WORKS_SQL,
        "create_warehouse": jobs.WAREHOUSE_SIZES_SQL,
        "weekday_of_runs": runs.HOURLY_WEEKDAYS_SQL,
        "subject_overlap": audits.SUBJECT_OVERLAP_SQL,
        "null_orcid_repeats": audits.NULL_ORCID_REPEATS_SQL,
        "title_revisions": audits.TITLE_REVISIONS_SQL,
        "author_dimension_compact": audits.COMPACT_AUTHORS_SQL,
        "doi_case_conflicts": audits.DOI_CASE_CONFLICTS_SQL,
        "author_org_drift": audits.ORGANIZATION_DRIFT_SQL,
        "missing_hourly_ticks": runs.MISSING_HOURS_SQL,
        "landing_sink": extract.EXTRACTED_WORKS_SQL,
        "jdbc_scan": jobs.ALL_ARTICLES_SQL,
        "staging_overwrite": jobs.FIRST_RUN_STAGED_AUTHORS_SQL,
        "staging_scan": jobs.FIRST_RUN_STAGED_AUTHORS_SQL,
        "preview": jobs.STAGED_PREVIEW_SQL,
        "field_select": works.SELECTED_FIELDS_SQL,
        "subject_search": works.ECONOMICS_WORKS_SQL,
        "type_filter": works.JOURNAL_ARTICLES_SQL,
        "created_range_filter": works.CREATED_ON_FIRST_DAY_SQL,
        "author_explode": authors.EXPLODED_AUTHORS_SQL,
        "author_flatten": authors.FLATTENED_AUTHORS_SQL,
        "drop_null_names": authors.NAMED_AUTHORS_SQL,
        "article_project": articles.CANDIDATE_ARTICLES_SQL,
        "author_dedup": authors.DISTINCT_AUTHORS_SQL,
        "trim_fields": authors.FLATTENED_AUTHORS_SQL,
        "first_affiliation": authors.FIRST_AFFILIATIONS_SQL,
        "dimension_name_variants": audits.DIMENSION_NAME_VARIANTS_SQL,
        "stale_batches": runs.STALE_BATCHES_SQL,
        "orcid_variants": audits.ORCID_VARIANTS_SQL,
        "article_author_links": reports.ARTICLE_AUTHORS_SQL,
        "publication_report": reports.PUBLICATION_COUNTS_SQL,
        "clean_warehouse": clean.CLEANED_ARTICLES_SQL,
        "affiliation_history": people.AFFILIATION_STAYS_SQL,
    }
