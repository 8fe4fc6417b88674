"""Entry point for ``python -m chainring.llm``, which runs a corpus job by name."""

from chainring.cli import main
from chainring.llm.bpe import token_digests
from chainring.llm.chat_format import format_chat_files
from chainring.llm.licenses import license_report
from chainring.llm.line_dedup import deduplicated_texts
from chainring.llm.order_minhash import document_fingerprints
from chainring.llm.packing import packing_plan
from chainring.llm.quality import quality_ablations, quality_verdicts
from chainring.llm.secret_scan import secret_report
from chainring.llm.simhash import simhash_groups
from chainring.llm.surrogates import pseudonymize

JOBS = (
    quality_verdicts,
    quality_ablations,
    license_report,
    secret_report,
    pseudonymize,
    deduplicated_texts,
    simhash_groups,
    document_fingerprints,
    format_chat_files,
    token_digests,
    packing_plan,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
