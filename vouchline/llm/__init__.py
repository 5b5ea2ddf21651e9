"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless documented otherwise, each operator preserves all input rows and columns and adds its output columns,
overwriting any input column with the same name.
"""
