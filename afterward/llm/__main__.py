"""The command line of the corpus jobs: ``python -m afterward.llm JOB --data-dir DIR [--output-dir DIR]``."""

from afterward.cli import main
from afterward.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.formatted_conversations,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.shard_assignments,
    queries.archived_pages,
)

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
