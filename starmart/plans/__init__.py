"""Plans: the star-schema transforms, the ETL jobs and the reports built on them.

* ``star`` — fact and dimension builders and the queries that write them;
* ``jobs`` — staging loads, star loads, run/rerun/resume of the whole ETL;
* ``incremental`` — daily arrival batches merged into the star;
* ``layout`` — co-located bucketed tables and time-partitioned exports;
* ``blocks`` — single steps of the load and the star, each on the landed tables;
* ``listening``, ``catalogue``, ``quality``, ``sessions`` — reports;
* ``approx`` — sketches and the reproducible sample;
* ``graph`` — artist PageRank;
* ``models`` — churn and upgrade propensity, daily plays forecast.
"""
