"""paystar: an incremental payroll warehouse and its reports, written as Spark jobs.

Layers:

* ``sources``   reading the landed tables and delivered CSV files
* ``functions`` column expressions that clean, type and validate payroll text
* ``operators`` DataFrame -> DataFrame building blocks (staging, dimensions, fact, keys)
* ``plans``     jobs of ``(spark, tables_dir)`` that answer one question each
* ``streaming`` file-stream versions of the loads and monitors
"""

__version__ = "0.1.0"
