"""The jobs over whole tables, each a function of (spark, tables), where ``tables`` is the folder that holds them."""

from eventloom.catalog import table
from eventloom.llm.decontamination import contamination_report
from eventloom.llm.language_model import text_probabilities
from eventloom.llm.maintext import page_texts
from eventloom.llm.near_duplicates import near_duplicate_classes
from eventloom.llm.neighbours import nearest_vectors
from eventloom.llm.packing import packed_sequences
from eventloom.llm.quality import quality_scores
from eventloom.llm.substrings import repeated_span_report
from eventloom.llm.tokenfiles import token_file_index
from eventloom.llm.toxicity import toxicity_scores
from eventloom.llm.urlrules import url_verdicts

__all__ = [
    "contamination_report",
    "near_duplicates",
    "nearest_vectors",
    "packed_sequences",
    "page_texts",
    "quality_scores",
    "repeated_spans",
    "text_probabilities",
    "token_file_index",
    "toxicity_scores",
    "url_verdicts",
]


def near_duplicates(spark, tables: str):
    """Each document's class of near duplicates and its number of links."""
    return near_duplicate_classes(table(spark, tables, "documents"))


def repeated_spans(spark, tables: str):
    """What is left of each document without passages that occur earlier."""
    return repeated_span_report(table(spark, tables, "documents"))
