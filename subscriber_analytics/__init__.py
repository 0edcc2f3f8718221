"""Subscriber analytics on Spark.

Cleans the raw subscriber, status, billing, order and viewing tables of a pay-TV and
broadband operator, derives spend, tenure and viewing features, fits a linear SVM
retention model and writes one wide row of eight descriptive labels per subscriber.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

from subscriber_analytics.rules import DEFAULT_AS_OF, CleaningRules, LabelRules, ModelRules

__all__ = ["DEFAULT_AS_OF", "CleaningRules", "LabelRules", "ModelRules"]
