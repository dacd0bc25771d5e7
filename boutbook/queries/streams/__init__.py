"""Streaming jobs, backfilled from the stored tables and restarted after each input batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from boutbook.queries.inputs import Inputs
from boutbook.schemas import BRACKET_DOCUMENT_SCHEMA
from boutbook.sources.scratch import new_output_path
from boutbook.streaming.brackets import BracketFeed
from boutbook.streaming.sheet import MatchLinker, SheetPatcher, WorkbookIntake
