"""Profile labelled tables, train binary classifiers and score new rows on Apache Spark."""
