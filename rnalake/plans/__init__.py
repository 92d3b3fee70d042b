"""Ready-made jobs and reports over a folder of a cohort's landed input tables.

Every public function here takes ``(spark, source_dir)`` and returns a lazy
DataFrame; jobs that store tables do so under the session's shared folder.
"""
