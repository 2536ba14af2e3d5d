"""Run a corpus operator from the command line: ``python -m cartwright.llm JOB FOLDER``."""

from cartwright.cli import main
from cartwright.llm import queries

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.license_matches,
    queries.near_duplicate_groups,
    queries.deduplicated_passages,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.source_mix,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
