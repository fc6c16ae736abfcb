"""Canopy clustering and k-means for large tables, on the Spark DataFrame API."""

import sys

from pyspark import cloudpickle

from understory.estimator import CanopyClusterer, ClusterModel
from understory.from_files import quick_train, train, train_all, train_records
from understory.operators.centers import Centers
from understory.operators.training import train_keyed
from understory.record_model import RecordModel
from understory.settings import Radii, TrainingSettings
from understory.sources.folders import read_table
from understory.sources.models import load_centers, save_centers

__all__ = [
    "CanopyClusterer",
    "Centers",
    "ClusterModel",
    "Radii",
    "RecordModel",
    "TrainingSettings",
    "load_centers",
    "quick_train",
    "read_table",
    "save_centers",
    "train",
    "train_all",
    "train_keyed",
    "train_records",
]

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
