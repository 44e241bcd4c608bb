"""courtside: a basketball box-score warehouse built on Spark DataFrames.

Landed feed documents are staged into keyed tables, modelled into a star
schema of teams, games and players, enriched with efficiency metrics and
judged by data-quality checks. Every step is a DataFrame -> DataFrame
function; only the jobs in :mod:`courtside.plans.jobs` and
:mod:`courtside.streaming` write data.
"""

__version__ = "0.1.0"
