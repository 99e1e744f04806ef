"""Reports, organised into one package per subject area.

Each module contains two kinds of function. *Transformations* take DataFrames and return a DataFrame.
*Jobs* take ``(spark, source)``, read the source tables, apply the transformations, write any
outputs to ``store`` and return the report.

Each package's ``sql`` folder specifies the output of its jobs in plain SQL; see ``definitions``.
"""
