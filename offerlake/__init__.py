"""offerlake: job-offer analytics on Spark.

Landed API responses and Bronze JSON files are turned into one offer schema,
screened by work-study rules, tagged with skills and folded into a keyed offers
table; reports, a star schema, data-quality checks, dashboard answers and an alert
outbox are built from that table. Every operator is a ``DataFrame -> DataFrame``
function made of built-in Spark expressions; the jobs in ``offerlake.plans`` and
``offerlake.streaming`` wire them to storage.
"""

__version__ = "0.1.0"
