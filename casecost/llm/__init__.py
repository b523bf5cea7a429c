"""Operators that turn raw documents into language-model training data.

Each module holds one operator with its own general interface. Texts are read
whole; Spark partitions, shuffles and joins the work, and Arrow batches carry
it to vectorised code where a column function cannot express a step.
"""
