"""LLM training data preparation: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

from leafleague.llm.chat import format_chats
from leafleague.llm.compression_classifier import score_quality
from leafleague.llm.decontamination import find_contamination
from leafleague.llm.mixing import mix_sources
from leafleague.llm.quality_rules import quality_ledger, quality_rule_ablation
from leafleague.llm.secret_scan import scan_secrets
from leafleague.llm.simhash import find_near_duplicates
from leafleague.llm.token_counts import count_tokens
from leafleague.llm.token_files import export_token_ids
from leafleague.llm.url_filter import filter_urls

__all__ = [
    "count_tokens",
    "export_token_ids",
    "filter_urls",
    "find_contamination",
    "find_near_duplicates",
    "format_chats",
    "mix_sources",
    "quality_ledger",
    "quality_rule_ablation",
    "scan_secrets",
    "score_quality",
]

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
