"""Cohort-scale imputation of missing DNA methylation values on Apache Spark."""

import sys

from pyspark import cloudpickle

from methylmend.options import ImputeOptions, SearchOptions
from methylmend.plans.cohort import Cohort, load_sites
from methylmend.plans.folder import FolderJob, OutputFolder, impute_folder, load_folder
from methylmend.plans.modelling import (
    ModelFolder,
    impute_with_least_squares,
    impute_with_search,
    impute_with_shared_model,
)
from methylmend.plans.regions import impute_regions
from methylmend.runtime.session import build_session

__all__ = [
    "Cohort",
    "FolderJob",
    "ImputeOptions",
    "ModelFolder",
    "OutputFolder",
    "SearchOptions",
    "build_session",
    "impute_folder",
    "impute_regions",
    "impute_with_least_squares",
    "impute_with_search",
    "impute_with_shared_model",
    "load_folder",
    "load_sites",
]

# Pickle the helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
