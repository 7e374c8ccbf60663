"""Table definitions for a corpus."""

from tagtide.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary (0 or 1) labels for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")

# Raw crawled web pages.
PAGES = Table("pages", "page_id bigint, url string, html string")
