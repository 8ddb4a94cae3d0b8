"""Forecasting with gradient-boosted trees, stored and scored as MLlib models.

The features describe activity in the month being predicted, so a forecast estimates what a given
level of activity should earn. It does not predict the activity itself.
"""

from pyspark import cloudpickle

import rigtally

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(rigtally)
