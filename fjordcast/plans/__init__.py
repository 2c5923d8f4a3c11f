"""Jobs: each reads the landed inputs below a folder and returns a DataFrame.

``derived.Derived`` builds the shared intermediate tables once per job; the ``*_jobs``
modules expose one function of ``(spark, root)`` per report, check or load.
"""
