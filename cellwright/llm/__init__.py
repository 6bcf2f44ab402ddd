"""Jobs that turn raw web text into language-model training data.

Archives of fetched pages, URL and quality filters, toxicity scores, exact and
near-duplicate removal, benchmark decontamination, token counts, token files and
packing into training sequences.  Every operator takes a DataFrame and the names of
the columns it needs; other columns may be present under any name.
"""
