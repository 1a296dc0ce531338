"""Directory layout of the data lake shared by all jobs."""

import hashlib

from pyspark.sql import SparkSession

from mealmill.errors import TokenKeyError
from mealmill.schemas import CURATED_ORDERS
from mealmill.sources.journal import DatasetMetadata
from mealmill.sources.order_table import OrderTable
from mealmill.sources.partitions import PARQUET, FileFormat
from mealmill.sources.zones import IngestionZones, Zone


class TokenKeyState:
    """Tracks whether the lake's phone tokens are keyed, so jobs never mix keyed and unkeyed tokens.

    The lake stores only a slow (scrypt) digest to verify the key, never the key itself.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None):
        self.key = key
        self._ledger = DatasetMetadata(spark, path)

    def checked_key(self) -> str | None:
        """Verify that the key matches the stored tokens and return it (None for unkeyed hashes)."""
        self.require_settled()
        if self._ledger.facts().get("digest") != self._digest():
            raise TokenKeyError(
                "the stored phone tokens were not made with the given token key"
            )
        return self.key

    def require_settled(self) -> None:
        """Raise ``TokenKeyError`` if rekeying is in progress."""
        if self._ledger.facts().get("is_under_way"):
            raise TokenKeyError(
                "the phone tokens are being rekeyed; finish that job first"
            )

    def begin_rekeying(self) -> bool:
        """Mark rekeying as in progress and return True, or return False if it has completed."""
        metadata = self._ledger.facts()
        if not self.key or metadata.get("digest", self._digest()) != self._digest():
            raise TokenKeyError(
                "rekeying needs a token key, and the same one on every attempt"
            )
        if not metadata:
            self._ledger.finish(digest=self._digest(), is_under_way=True)
        return metadata.get("is_under_way", True)

    def finish_rekeying(self) -> None:
        """Record that all stored tokens have been rekeyed."""
        self._ledger.finish(digest=self._digest(), is_under_way=False)

    def _digest(self) -> str | None:
        if not self.key:
            return None
        return hashlib.scrypt(
            self.key.encode(), salt=b"phone tokens", n=2**14, r=8, p=1
        ).hex()


class Lake:
    """The data lake zones and the warehouse table under one root directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone_format: FileFormat = PARQUET,
        token_key: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.received = IngestionZones(spark, self.path("received"), zone_format)
        self.landing = self.received.landing
        self.quarantine = self.received.quarantine
        self.curated = Zone(spark, self.path("curated"), CURATED_ORDERS, zone_format)
        self.orders = OrderTable(spark, self.path("orders"))
        self.tokens = TokenKeyState(spark, self.path("tokens"), token_key)

    def path(self, name: str) -> str:
        """Return the path of the named directory under the lake root."""
        return f"{self.root}/{name}"
