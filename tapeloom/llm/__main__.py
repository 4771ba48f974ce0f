"""Run a text processing job on a directory of input tables."""

from tapeloom.cli import build_parser, run_command
from tapeloom.llm import queries

JOBS = (
    queries.html_extraction,
    queries.language_id,
    queries.quality_rules,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.document_fingerprints,
    queries.source_mixing,
    queries.conversation_windows,
    queries.length_packing,
    queries.token_output,
    queries.training_batches,
)

if __name__ == "__main__":
    run_command(
        build_parser("tapeloom.llm", __doc__, {job.__name__: job for job in JOBS}, {})
    )
