"""Models trained on the program's historical data.

Feature engineering and training run in Spark. A fitted model is a small set of parameters, stored as a table and
applied as a plain column expression. The parameters are rounded first so that predictions do not depend on task
completion order.
"""
