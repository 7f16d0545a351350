"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns one output row per input row, including duplicates, and
treats null text as an empty string. Functions named ``with_...`` preserve all input columns, overwriting any
that share a name with an output column.
"""
