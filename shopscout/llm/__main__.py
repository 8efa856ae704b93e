"""Command-line entry point for the corpus jobs."""

from shopscout.cli import main
from shopscout.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.near_duplicate_components,
    jobs.repeated_substrings,
    jobs.benchmark_contamination,
    jobs.nearest_embeddings,
    jobs.byte_bpe_round_trip,
    jobs.token_store_round_trip,
    jobs.warc_fixity_audit,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, program="shopscout.llm")
