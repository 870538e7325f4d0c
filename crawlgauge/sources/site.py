"""Keep the report files served by the website in sync with the stored rows, using a manifest.

Exporting only files that have rows is not enough: when a lens loses its last row, nothing in the table
marks its file as stale. The manifest lists every file ever published here with a digest of its
entries, so comparing it with the table detects new, changed and emptied files.

A file is recorded with a null digest *before* it is written, and its digest is set afterwards. An
interrupted run therefore never leaves a digest that does not match its file. Each section of the site
has its own manifest table, so histograms and timeseries can be published concurrently.

The manifest cannot detect changes made to a file after publishing, so audits read the files directly.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.operators.frames import aggregate, create_small_df, union_all
from crawlgauge.sources.exports import export_listed_arrays, assign_line_numbers
from crawlgauge.sources.files import ENCODED_COLON, FileSystem
from crawlgauge.sources.report_files import read_report_folder
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table

# Site sections: files in date folders, and all other files.
DATED, UNDATED = "dated", "undated"

# Matches the audit statuses that can be fixed by rewriting the file.
IS_DAMAGED = "status IN ('missing', 'differs')"

_MANIFESTS = {
    section: Table(section, "path string, digest string", swapped=True)
    for section in (DATED, UNDATED)
}
# Legacy JSON manifests from earlier versions, used as a fallback until the section is next published.
_PENDING_MARKER_PATTERNS = {DATED: "????_??_??.json", UNDATED: "timeseries.json"}
_EMPTY_FINGERPRINT = "0:0"


class ReportSite:
    """A folder of published report files. Files not in the manifest are only overwritten on request."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._manifest = Store(spark, f"{self.folder}/_manifest")

    def has(self, path: str) -> bool:
        return self._files.exists(f"{self.folder}/{path.replace(':', ENCODED_COLON)}")

    def reconcile(
        self,
        section: str,
        entries_df: DataFrame,
        order_by: str,
        forced_paths: Iterable[str] | DataFrame = (),
        covers: str = "true",
        renew_all: bool = False,
    ) -> int:
        """Rewrite the published files that differ from ``entries_df``, and return the number of files written.

        A file without entries is written as an empty array; files are never deleted.

        Args:
            section: Whether the files are ``DATED`` or ``UNDATED``.
            entries_df: Rows with the ``path`` of their file and the JSON text of their ``entry``.
            order_by: The SQL ORDER BY list that sorts the entries within a file.
            forced_paths: Paths to write unconditionally, or a DataFrame with such a ``path`` column.
            covers: SQL predicate for whether ``entries_df`` is the source of truth for a published ``path``.
            renew_all: Write every file that has entries, even if it is unchanged.
        """
        if not isinstance(forced_paths, DataFrame):
            forced_paths = create_small_df(
                self._spark, zip(forced_paths), "path string"
            )
        state_dfs = [
            aggregate(
                entries_df,
                ["path"],
                stored="count(*) || ':' || sum(CAST(xxhash64(entry) AS decimal(20)))",
            ),
            self._listed(section).selectExpr("path", "digest", "true AS published"),
            forced_paths.selectExpr("path", "true AS renewed"),
        ]
        aggregations = {
            name: f"max({name})"
            for name in ("stored", "digest", "published", "renewed")
        }
        expected_digest = f"coalesce(stored, '{_EMPTY_FINGERPRINT}')"
        is_stale = f"published AND ({covers}) AND NOT digest <=> {expected_digest}"
        needs_write = (
            f"(renewed OR {is_stale} OR {renew_all} AND stored IS NOT NULL) IS TRUE"
        )
        files_df = aggregate(union_all(state_dfs), ["path"], **aggregations).selectExpr(
            "path",
            "digest",
            "published",
            f"{expected_digest} AS wanted",
            f"{needs_write} AS due",
        )
        with Scratch(self._spark) as scratch:
            files_df = scratch.keep(files_df.where("published OR due"), "files")
            # Materialize the paths separately, so Spark knows when there are few and avoids shuffling other files' entries.
            paths_df = scratch.keep(files_df.where("due").select("path"), "due")
            if num_files := paths_df.count():
                self._enter(section, files_df, "NULL")
                export_listed_arrays(
                    entries_df, order_by, paths_df, num_files, self.folder
                )
                self._enter(section, files_df, "wanted")
        return num_files

    def audit(self, reports: Iterable[tuple[DataFrame, str]]) -> DataFrame:
        """Compare every file, line by line, with the content expected from the (entries, ORDER BY) pairs in ``reports``.

        Returns each ``path`` that is stored, served or was ever published, with its number of stored ``entries``
        and a ``status``. The status is ``current`` if the file matches exactly. Otherwise a published file is
        ``missing`` or ``differs``, and any other path is ``unpublished``, or ``foreign`` if an untracked file exists there.
        """
        stored_df = union_all(
            _compute_fingerprints(entries_df, order_by)
            for entries_df, order_by in reports
        )
        files_df = read_report_folder(self._spark, self.folder, tolerate_damage=True)
        served_df = files_df.selectExpr(
            "path", f"{_fingerprint_sql('content')} AS served"
        )
        status_sql = f"""CASE
            WHEN served = coalesce(stored, {_fingerprint_sql("'[]'")}) THEN 'current'
            WHEN published THEN if(served IS NULL, 'missing', 'differs')
            ELSE if(served IS NULL, 'unpublished', 'foreign') END"""
        joined_df = stored_df.join(served_df, "path", "full").join(
            self._published(), "path", "full"
        )
        return joined_df.selectExpr(
            "path", "coalesce(entries, 0) AS entries", f"{status_sql} AS status"
        )

    def _published(self) -> DataFrame:
        return union_all(map(self._listed, _MANIFESTS)).selectExpr(
            "path", "true AS published"
        )

    def _listed(self, section: str) -> DataFrame:
        table = _MANIFESTS[section]
        if not self._manifest.exists(table) and (
            legacy_paths := self._files.children(
                self._manifest.root, _PENDING_MARKER_PATTERNS[section]
            )
        ):
            explode_sql = (
                "explode(from_json(value, 'map<string, string>')) AS (path, digest)"
            )
            return self._spark.read.text(legacy_paths).selectExpr(explode_sql)
        return self._manifest.read(table)

    def _enter(self, section: str, files_df: DataFrame, digest_sql: str) -> None:
        self._manifest.replace(
            _MANIFESTS[section],
            files_df.selectExpr("path", f"if(due, {digest_sql}, digest) AS digest"),
        )


def _compute_fingerprints(entries_df: DataFrame, order_by: str) -> DataFrame:
    """Return each ``path`` with its count of ``entries`` and, as ``stored``, its expected ``_fingerprint_sql`` value."""
    lines_df = assign_line_numbers(
        entries_df.withColumnRenamed("path", "file"), order_by
    )
    closing_bracket_hash = "xxhash64(int(count(*) + 1), ']')"
    files_df = aggregate(
        lines_df,
        ["file"],
        entries="count(*)",
        stored=f"bit_xor(xxhash64(line, text)) ^ {closing_bracket_hash}",
    )
    return files_df.withColumnRenamed("file", "path")


def _fingerprint_sql(content: str) -> str:
    """Return SQL that fingerprints ``content``. Hashes include line numbers to detect reordered or duplicate lines."""
    lines_sql = rf"split(trim(TRAILING '\n' FROM {content}), '\n')"
    return f"aggregate(transform({lines_sql}, (text, nth) -> xxhash64(nth + 1, text)), 0L, (so_far, more) -> so_far ^ more)"
