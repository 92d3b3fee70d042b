"""rnalake: load, standardize, annotate and map RNA-seq read-count cohorts on Spark.

Layout:

* :mod:`rnalake.functions` - column expressions (path parts, strict parsing);
* :mod:`rnalake.sources` - raw inputs, portal files, fetching and the table store;
* :mod:`rnalake.operators` - DataFrame-to-DataFrame steps;
* :mod:`rnalake.plans` - ready-made jobs and reports over a folder of inputs;
* :mod:`rnalake.streaming` - incremental versions of the load jobs.
"""

__version__ = "0.1.0"
