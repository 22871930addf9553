"""Customer-feedback analytics on Apache Spark.

The library cleans customer comments, predicts a rating from the text, compares it with the
customer's own rating, and reports the best and worst performing agents, teams and contact types.
"""

__version__ = "0.1.0"
