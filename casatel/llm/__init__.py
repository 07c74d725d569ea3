"""Operators that prepare text for training language models: duplicate and
benchmark removal, toxicity, extraction, formatting, token counts, packing and
language-model scores. Each module holds one operator; `queries` applies them
to the tables of a folder."""
