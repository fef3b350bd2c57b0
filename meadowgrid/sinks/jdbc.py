"""JDBC sink for the traveller table in a relational database such as PostgreSQL."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from meadowgrid.sinks.travellers import get_earliest_alerts, require_valid_ids
from meadowgrid.sources.schemas import MAX_BEE_ID_LENGTH, MESSAGE_ID

DEFAULT_TABLE = "longdistancetravellers"

_ALERT_COLUMNS = f"bee_id VARCHAR({MAX_BEE_ID_LENGTH}) NOT NULL, square_count BIGINT"
_JDBC_BATCH_SIZE = 10_000


class JdbcTravellerTable:
    """An ``AlertStore`` in the connection's current schema, created if missing. The database generates the ids.

    Executors write a batch to a staging table in parallel, over at most ``connections`` connections.
    A single transaction then moves it into the target table and records its label, so writes are
    idempotent across task retries and batch replays. ``properties`` are passed to the JDBC connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = DEFAULT_TABLE,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]{0,39}", table):
            raise ValueError(
                f"table must be a plain name of at most 40 characters, got {table!r}"
            )
        self._spark = spark
        self._url = url
        self._table = table
        self._labels = f"{table}_batches"
        self._connections = connections
        self._is_postgres = url.startswith("jdbc:postgresql:")
        self._properties = (
            {"driver": "org.postgresql.Driver"} if self._is_postgres else {}
        ) | dict(properties or {})

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by id range."""
        with self._connection() as connection:
            self._create_missing_tables(connection)
            max_id = _query_scalar(connection, f"SELECT MAX(id) FROM {self._table}")
        df = self._spark.read.jdbc(
            self._url,
            self._table,
            "id",
            0,
            max(max_id, 0) + 1,
            self._connections,
            properties=self._properties,
        )
        return df.select("id", "bee_id", "square_count")

    def append(self, alerts: DataFrame, label: str) -> None:
        self._save(alerts, label)

    def insert_new(self, alerts: DataFrame, label: str) -> None:
        is_new_bee = f"NOT EXISTS (SELECT 1 FROM {self._table} saved WHERE saved.bee_id = batch.bee_id)"
        self._save(get_earliest_alerts(alerts), label, condition=is_new_bee)

    def replace(self, alerts: DataFrame, label: str) -> None:
        if self._is_postgres:
            truncate_sql = [f"TRUNCATE TABLE {self._table} RESTART IDENTITY"]
        else:
            truncate_sql = [
                f"DELETE FROM {self._table}",
                f"ALTER TABLE {self._table} ALTER COLUMN id RESTART WITH 1",
            ]
        self._save(alerts, label, first=truncate_sql)

    def _save(
        self,
        alerts: DataFrame,
        label: str,
        first: Sequence[str] = (),
        condition: str = "1 = 1",
    ) -> None:
        with self._connection() as connection:
            self._create_missing_tables(connection)
            if _query_scalar(
                connection,
                f"SELECT COUNT(*) FROM {self._labels} WHERE label = ?",
                label,
            ):
                return
            with self._staged(connection, alerts) as staging, _transaction(connection):
                for statement in first:
                    _execute(connection, statement)
                _execute(
                    connection,
                    f"""INSERT INTO {self._table} (bee_id, square_count)
                        SELECT bee_id, square_count FROM (SELECT DISTINCT * FROM {staging}) batch
                        WHERE {condition} ORDER BY msg_partition, msg_offset""",
                )
                _execute(
                    connection, f"INSERT INTO {self._labels} (label) VALUES (?)", label
                )

    @contextmanager
    def _staged(self, connection, alerts: DataFrame) -> Iterator[str]:
        staging = f"{self._table}_staging_{uuid.uuid4().hex[:12]}"
        _execute(
            connection,
            f"CREATE TABLE {staging} (msg_partition BIGINT, msg_offset BIGINT, {_ALERT_COLUMNS})",
        )
        try:
            writer = (
                require_valid_ids(alerts)
                .select(*MESSAGE_ID, "bee_id", "square_count")
                .write
            )
            writer.options(batchsize=_JDBC_BATCH_SIZE, numPartitions=self._connections)
            writer.jdbc(self._url, staging, "append", self._properties)
            yield staging
        finally:
            _execute(connection, f"DROP TABLE {staging}")

    def _create_missing_tables(self, connection) -> None:
        table_schemas = {
            self._table: f"id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, {_ALERT_COLUMNS}",
            self._labels: "label VARCHAR(255) PRIMARY KEY",
        }
        metadata = connection.getMetaData()
        for name, columns in table_schemas.items():
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), stored_name, None)
            ) as matches:
                is_missing = not matches.next()
            if is_missing:
                _execute(connection, f"CREATE TABLE {name} ({columns})")

    def _connection(self) -> closing:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        if "driver" in self._properties:
            # Instantiate the driver directly: DriverManager can't load classes from --packages or --jars.
            return closing(
                getattr(jvm, self._properties["driver"])().connect(
                    self._url, properties
                )
            )
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))


@contextmanager
def _transaction(connection) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


@contextmanager
def _prepare_statement(connection, sql: str, parameters: Sequence[str]) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        yield statement


def _execute(connection, sql: str, *parameters: str) -> None:
    with _prepare_statement(connection, sql, parameters) as statement:
        statement.executeUpdate()


def _query_scalar(connection, sql: str, *parameters: str) -> int:
    with _prepare_statement(connection, sql, parameters) as statement, closing(
        statement.executeQuery()
    ) as result:
        result.next()
        return result.getLong(1)
