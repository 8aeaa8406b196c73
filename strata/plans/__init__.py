"""The layers of the daily job as DataFrame functions.

Each module holds pure transforms (``DataFrame -> DataFrame``) and, for each result a
user asks for, a job function ``(spark, root, **settings) -> DataFrame`` that reads the
tables of a data root and applies the transforms. Nothing is collected to the driver.
"""
