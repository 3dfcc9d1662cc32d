"""cloudtally: cloud inventory and usage reporting on Apache Spark.

The package turns a cloud's operational records (projects, users, roles,
quotas, virtual machines, volumes, images, hosts and resource allocations)
into reporting tables.  Every builder is a lazy DataFrame transformation;
nothing is collected to the driver except single watermark values.

Layout:

* ``sources``   -- declared schemas and readers for source tables and listings
* ``functions`` -- reusable column expressions (flags, host names, ids, JSON)
* ``operators`` -- generic building blocks: latest row per key, upsert,
                   presence tracking, lifetime-to-days expansion, watermarks
* ``plans``     -- the reporting tables and reports built from those parts
* ``streaming`` -- Structured Streaming jobs that keep tables current
* ``jobs``      -- ready-to-run reports taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
