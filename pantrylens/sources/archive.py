"""Restore files that were archived as table rows, so that file-based jobs can read them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.sql import with_column_no_pushdown

# Longer exports are split into part files, so that no single task has to write a whole export.
LINES_PER_PART_FILE = 50_000

# The low bits of monotonically_increasing_id, which hold the row number within a partition.
PARTITION_ROW_MASK = 2**33 - 1


def restore_exports(
    lines_df: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_PART_FILE
) -> None:
    """Write rows (file_name, line_no, line) back as TSV files.

    Each export becomes a directory `export=<name>.d`, partitioned by `volume`. Each part file
    holds the export's header (line 0) followed by a contiguous range of its lines, in order.
    """
    chunked_df = lines_df.select(
        "file_name",
        F.expr(f"line_no div {lines_per_file}").alias("volume"),
        "line_no",
        "line",
    )
    overflow_lines_df = chunked_df.filter(F.col("line_no") >= lines_per_file)
    overflow_chunks_df = overflow_lines_df.select("file_name", "volume").distinct()
    headers_df = chunked_df.filter("line_no = 0").distinct()
    (
        chunked_df.filter("line_no != 0")
        .unionByName(headers_df)
        .unionByName(overflow_chunks_df.join(headers_df.drop("volume"), "file_name"))
        .withColumn("export", F.concat(F.url_encode("file_name"), F.lit(".d")))
        .repartition("export", "volume")
        .sortWithinPartitions("export", "volume", "line_no")
        .select("export", "volume", "line")
        .write.partitionBy("export", "volume")
        .text(output_dir)
    )


def export_name() -> Column:
    """Return a scanned file's export name from its partition path, or else from its file name."""
    export_dir = F.regexp_extract(
        "_metadata.file_path", r"/export=([^/]*\.d)/volume=\d+/[^/]*$", 1
    )
    # Percent signs in the encoded name are escaped by the writer, and again in the URI.
    encoded_name = F.regexp_replace(
        F.regexp_replace(export_dir, r"\.d$", ""), "%25(25)?", "%"
    )
    return F.when(export_dir != "", F.url_decode(encoded_name)).otherwise(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    )


def restore_texts(files_df: DataFrame, output_dir: str) -> None:
    """Write the `content` of archived text files as text, concatenating many per output file.

    The writer appends a newline to each value, so an existing trailing newline is stripped. The
    reader drops a byte order mark (BOM) at the start of a file, so a BOM there is written twice.
    """
    texts_df = with_column_no_pushdown(
        files_df.filter("content != ''"),
        "text",
        F.regexp_replace("content", r"\n\z", ""),
    )
    is_first_row = F.monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK) == 0
    with_doubled_bom = F.regexp_replace("text", r"\A\uFEFF", "$0$0")
    texts_df.select(
        F.when(is_first_row, with_doubled_bom).otherwise(F.col("text"))
    ).write.text(output_dir)
