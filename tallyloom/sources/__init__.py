"""Readers and writers: declared extract schemas, loaders, CSV and triplet files."""

from tallyloom.sources.extracts import Extracts, read_extract
from tallyloom.sources.schemas import SCHEMAS

__all__ = ["Extracts", "SCHEMAS", "read_extract"]
