"""Analytics for parcel-delivery networks, built on Spark DataFrames."""

from parcelscope.network import Network
from parcelscope.session import build_session, local_session
from parcelscope.sources.tables import read_network

__all__ = ["Network", "build_session", "local_session", "read_network"]
