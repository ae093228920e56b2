"""landfall: a Spark-native batch engine for a travel-arrival star schema.

Raw monthly arrival exports, daily update files, demographic exports and
code-list text files are cleaned with native Spark column expressions,
assembled into a checked star schema (one fact table and eight dimensions),
merged with keyed upserts, gated by data-quality checks and queried by
grouped analytics.  Every step is a DataFrame-to-DataFrame function so a
caller can compose it into a larger plan and let Catalyst optimise the whole.
"""

__version__ = "0.1.0"
