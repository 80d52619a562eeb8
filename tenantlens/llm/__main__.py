"""Entry point for ``python -m tenantlens.llm``. Exposes each corpus job as a subcommand."""

from tenantlens.cli import main
from tenantlens.llm import jobs

COMMANDS = (
    jobs.page_main_texts,
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.exact_copy_groups,
    jobs.near_duplicate_components,
    jobs.repeated_passages,
    jobs.source_mixture,
    jobs.packed_pieces,
    jobs.packed_conversations,
    jobs.document_languages,
    jobs.whitened_embeddings,
    jobs.dataset_manifest,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
