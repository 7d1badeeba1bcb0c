"""Statistical models of the panel, fitted from aggregates that Spark computes."""

from pyspark import cloudpickle

from macropanel.models import kernels

# Serialize the kernels' code with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
