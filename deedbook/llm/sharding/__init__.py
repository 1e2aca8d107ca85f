"""Hilbert curve sharding over several metadata columns, enabling file skipping for filters on any of them."""

from deedbook.llm.sharding.files import read_shards, write_shards
from deedbook.llm.sharding.shards import assign_shards

__all__ = ["assign_shards", "read_shards", "write_shards"]
