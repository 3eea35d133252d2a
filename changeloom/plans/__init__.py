"""Predefined jobs and reports for the subscription business, each a function of ``(spark, data_dir)``.

Plans apply the generic operators and jobs to the tables declared in :mod:`changeloom.plans.business`.
"""
