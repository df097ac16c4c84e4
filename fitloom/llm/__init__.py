"""Text corpus preparation for language models: filtering, deduplication, scoring, mixing, archives and embeddings.

Operators accept documents (integer `doc_id` and `text`), pages (`page_id`, `url` and `html`)
or vectors (`vec_id` and `embedding`). Unless documented otherwise, each operator:

- Returns one row per input row, so empty input produces empty output.
- Preserves all other columns, overwriting any that share a name with an output column.
- Treats null text as empty and never truncates long text.
- Produces identical results for duplicate rows.
"""
