"""Named catalog jobs over an archive folder.

Each job takes a ``SparkSession`` and the folder holding the archive's tables
(one ``<name>.parquet`` each, see :mod:`skyledger.tables`), runs one operator
or pipeline over the whole tables and returns the result as a DataFrame.
Jobs that write (snapshots, appends) do so under a fresh folder of the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import scalars as S
from skyledger.functions import header as H
from skyledger.operators import backup as bak
from skyledger.operators import (
    dedup, equipment, filters, ids, integrity, layout, pixels, processing_sets, reports, sky,
    target_names,
)
from skyledger.operators import solutions as sol
from skyledger.plans import ingest as ing
from skyledger.schemas import CATALOG_COLUMNS
from skyledger.sources import files as srcfiles
from skyledger.sources import headers as hdr
from skyledger.sources.frames import extract_once
from skyledger.sources.store import CatalogStore, validate_catalog, write_tables
from skyledger.tables import read_table, table_path
from skyledger.workspace import FileSystem, fresh_dir, stored

LIBRARY_ROOT = layout.DEFAULT_LIBRARY_ROOT


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _extracted(spark, root):
    return extract_once(_t(spark, root, "drop_files"), _t(spark, root, "cameras"),
                        _t(spark, root, "telescopes"))


# ---- filters ---------------------------------------------------------------

def missing_hashes(spark, root):
    """Cataloged frames that have no content hash yet."""
    return filters.missing_hashes(_t(spark, root, "catalog_frames"))


def calibration_frames(spark, root):
    """Frames filed under a reserved calibration or masters object name."""
    return filters.calibration_frames(_t(spark, root, "catalog_frames"))


def usable_target_frames(spark, root):
    """Frames of real targets that are neither purged nor bad."""
    return filters.usable_target_frames(_t(spark, root, "catalog_frames"))


def light_frames(spark, root):
    """Frames whose type is exactly LIGHT."""
    return filters.light_frames(_t(spark, root, "catalog_frames"))


def flagged_duplicates(spark, root):
    """Frames whose stored duplicate flag is set."""
    return filters.flagged_duplicates(_t(spark, root, "catalog_frames"))


# ---- scalar functions over the catalog ------------------------------------

def clean_filter(spark, root):
    """Each frame's filter with long names shortened (Red to R, Oiii to OIII, ...)."""
    c = _t(spark, root, "catalog_frames")
    return c.select("id", "filter", S.clean_filter("filter").alias("clean"))


def session_month(spark, root):
    """Month of the observing night of each frame, as used in library paths."""
    c = _t(spark, root, "catalog_frames")
    return c.select("id", S.session_month("obs_date").alias("month"))


def obs_day(spark, root):
    """Calendar day of each frame's observation, without the night shift."""
    c = _t(spark, root, "catalog_frames")
    return c.select("id", S.obs_day("obs_date").alias("day"))


def path_token(spark, root):
    """Telescope and filter of each frame as library folder names."""
    c = _t(spark, root, "catalog_frames")
    return c.select("id", S.tel_token("telescope").alias("tel_token"),
                    S.filter_token("filter").alias("filter_token"))


def library_name(spark, root):
    """Library file name of each staged file: padded id, underscore, old name."""
    s = _t(spark, root, "staged_frames")
    return s.select("id", "orig_file",
                    S.library_name(F.col("id"), F.col("orig_file")).alias("name")).distinct()


def field_of_view(spark, root):
    """Field of view in arcminutes of each frame taken with a listed camera."""
    return reports.field_of_view_per_frame(_t(spark, root, "catalog_frames"),
                                           _t(spark, root, "cameras"))


def sidecar_path(spark, root):
    """Name of the plate-solver sidecar belonging to each frame."""
    c = _t(spark, root, "catalog_frames")
    return c.select("id", "folder", S.sidecar_name("file").alias("sidecar"))


# ---- files and headers -----------------------------------------------------

def scan_files(spark, root):
    """Image files of the drop folder that the catalog considers."""
    return srcfiles.scan_files(_t(spark, root, "drop_files")).select("folder", "file", "length")


def split_bad_files(spark, root):
    """Every considered drop file with whether it is marked bad by name."""
    return srcfiles.split_bad_files(_t(spark, root, "drop_files"))


def content_hash(spark, root):
    """MD5 of every drop file's bytes."""
    f = _t(spark, root, "drop_files")
    return f.select("folder", "file", S.content_hash("content").alias("md5sum"))


def scan_headers(spark, root):
    """Header keyword map and card count of every readable drop file."""
    return hdr.scan_headers(_t(spark, root, "drop_files"))


def header_keys(spark, root):
    """Every drop file's header keywords in order."""
    return hdr.header_keys(_t(spark, root, "drop_files"))


def header_value(spark, root):
    """FILTER (default <none>) and XBINNING values of every readable drop file."""
    heads = hdr.scan_headers(_t(spark, root, "drop_files"))
    return heads.select("folder", "file",
                        H.header_value("header", "FILTER", S.NO_FILTER).alias("filter_value"),
                        H.header_value("header", "XBINNING").alias("xbinning_value"))


def unbinned_width(spark, root):
    """Sensor width in unbinned pixels of every readable drop file."""
    heads = hdr.scan_headers(_t(spark, root, "drop_files"))
    x = S.to_long(H.header_value("header", "NAXIS1"))
    binning = S.to_long(H.header_value("header", "XBINNING"))
    return heads.select("folder", "file", S.unbinned_width(x, binning).alias("width"))


def parse_obs_date(spark, root):
    """Observation time of every readable drop file, parsed and to whole seconds."""
    heads = hdr.scan_headers(_t(spark, root, "drop_files"))
    ts = S.parse_obs_date(H.header_value("header", "DATE-OBS"))
    return heads.select("folder", "file", ts.alias("obs_date")).select(
        "folder", "file", "obs_date", S.whole_seconds_text("obs_date").alias("obs_text"))


def header_keyword_profile(spark, root):
    """How often each header keyword occurs across drop files."""
    return hdr.header_keyword_profile(_t(spark, root, "drop_files"))


def incomplete_headers(spark, root):
    """Drop files whose headers lack cards that cataloging needs."""
    return hdr.incomplete_headers(_t(spark, root, "drop_files"))


def extract_frames(spark, root):
    """Typed frame record of every readable, not bad-named drop file.

    The files that can't be read are written with their reasons as table ``rejects``."""
    extracted = _extracted(spark, root)
    write_tables(spark, fresh_dir(spark, "extract_frames"), rejects=extracted.rejects)
    return extracted.frames


# ---- equipment -------------------------------------------------------------

def identify_camera(spark, root):
    """Camera of each cataloged frame from its image width."""
    return equipment.identify_camera(_t(spark, root, "catalog_frames"),
                                     _t(spark, root, "cameras"))


def identify_telescope(spark, root):
    """Telescope of each cataloged frame from its focal length."""
    return equipment.identify_telescope(_t(spark, root, "catalog_frames"),
                                        _t(spark, root, "telescopes"))


def unidentified_equipment(spark, root):
    """Widths and focal lengths no listed camera or telescope matches."""
    return equipment.unidentified_equipment(_t(spark, root, "catalog_frames"))


# ---- deduplication and ids ------------------------------------------------

def new_frames(spark, root):
    """Extracted drop files whose content is not yet cataloged."""
    frames = _extracted(spark, root).frames
    return dedup.new_frames(frames, _t(spark, root, "catalog_frames")).select(
        "folder", "file", "md5sum")


def find_duplicates(spark, root):
    """All pairs of cataloged frames holding the same content."""
    return dedup.find_duplicates(_t(spark, root, "catalog_frames"))


def match_by_hash(spark, root):
    """Each cataloged frame paired with the first backup file of the same content."""
    return dedup.match_by_hash(_t(spark, root, "catalog_frames"), _t(spark, root, "backup_frames"))


def mark_duplicates(spark, root):
    """Flags per frame; the recomputed flags are also written back as a new
    catalog snapshot under the checkpoint root."""
    catalog = _t(spark, root, "catalog_frames")
    write_tables(spark, fresh_dir(spark, "mark_duplicates"),
                 catalog=dedup.with_duplicate_flags(catalog))
    return dedup.mark_duplicates(catalog)


def duplicate_group_report(spark, root):
    """Every hash held by several cataloged frames, with the frame to keep."""
    return dedup.duplicate_group_report(_t(spark, root, "catalog_frames"))


def next_id(spark, root):
    """The id the next accepted file will receive."""
    return ids.next_id(_t(spark, root, "catalog_frames"))


def order_files(spark, root):
    """Position of each considered drop file in id-assignment order."""
    return ids.order_files(srcfiles.scan_files(_t(spark, root, "drop_files")))


def assign_ids(spark, root):
    """Ids the new drop files would receive, consecutive after the catalog's highest."""
    catalog = _t(spark, root, "catalog_frames")
    accepted = dedup.new_frames(_extracted(spark, root).frames, catalog)
    start = ids.next_id_value(catalog)
    return ids.assign_ids(accepted.select("folder", "file", "md5sum"), start,
                          tie_breakers=["md5sum"]).select("id", "folder", "file")


# ---- layout manifests ------------------------------------------------------

def plan_layout(spark, root):
    """Library location of every staged frame, with where it was before.

    Frames without a location are written with their reasons as table ``rejects``."""
    planned = layout.plan_layout(_t(spark, root, "staged_frames"), LIBRARY_ROOT)
    write_tables(spark, fresh_dir(spark, "plan_layout"), rejects=planned.rejects)
    return planned.rows


def relayout_catalog(spark, root):
    """Moves after re-planning every frame, written as table ``moves`` for review.

    Frames without a location are written with their reasons as table ``rejects``."""
    planned = layout.relayout_catalog(_t(spark, root, "catalog_frames"), LIBRARY_ROOT)
    write_tables(spark, fresh_dir(spark, "relayout_catalog"), rejects=planned.rejects)
    return stored(planned.rows, "relayout_catalog/moves").select(
        "id", "src_folder", "src_file", "dst_folder", "dst_file", "action")


def revert_stage(spark, root):
    """Moves that put every staged file back where it was before the last move."""
    return layout.revert_stage(_t(spark, root, "staged_frames"))


def repair_library_ids(spark, root):
    """Library file names whose id prefix disagrees with the catalog id."""
    return layout.repair_library_ids(_t(spark, root, "catalog_frames"))


# ---- restore, integrity, solutions ----------------------------------------

def restore_from_backup(spark, root):
    """Copy manifest restoring cataloged files from a backup scan by content,
    written as a table for review (no file is copied)."""
    manifest = integrity.restore_from_backup(_t(spark, root, "catalog_frames"),
                                             _t(spark, root, "backup_frames"))
    return stored(manifest, "restore_from_backup")


def check_manifest(spark, root):
    """Restore actions that would fail, with the reason."""
    backup = _t(spark, root, "backup_frames")
    manifest = integrity.restore_from_backup(_t(spark, root, "catalog_frames"), backup)
    return integrity.check_manifest(manifest, backup)


def backfill_hashes(spark, root):
    """Catalog with missing hashes filled in, written as a new catalog snapshot."""
    filled = integrity.backfill_hashes(_t(spark, root, "catalog_frames"),
                                       _t(spark, root, "library_files"))
    return stored(filled, "backfill_hashes").select("id", "md5sum", "file_not_found")


def scan_solutions(spark, root):
    """Solved position, rotation and pixel scale read from every solver sidecar."""
    return sol.scan_solutions(_t(spark, root, "solver_sidecars"))


def attach_solutions(spark, root):
    """Each light frame with its plate solution or the reason it has none; the
    solutions and the errors are also written as two tables."""
    attached = sol.attach_solutions(_t(spark, root, "catalog_frames"),
                                    _t(spark, root, "solver_sidecars")).checkpoint()
    write_tables(spark, fresh_dir(spark, "attach_solutions"),
                 solutions=sol.solutions_table(attached), solve_errors=sol.solve_errors(attached))
    return attached.select("id", "status", "error", *sol.SOLUTION_COLUMNS)


def pointing_offsets(spark, root):
    """Distance between each solved frame's requested and true centre."""
    catalog = _t(spark, root, "catalog_frames")
    attached = sol.attach_solutions(catalog, _t(spark, root, "solver_sidecars"))
    return sol.pointing_offsets(catalog, sol.solutions_table(attached))


# ---- reports ---------------------------------------------------------------

def target_summary(spark, root):
    """Exposure per target, filter and observation date over usable frames."""
    return reports.target_summary(_t(spark, root, "catalog_frames"))


def order_targets(spark, root):
    """The target summary with its report position."""
    return reports.order_targets(_t(spark, root, "catalog_frames"))


def calibration_summary(spark, root):
    """Count and exposure of calibration frames per camera, type, filter, folder, date."""
    return reports.calibration_summary(_t(spark, root, "catalog_frames"))


def image_scales(spark, root):
    """Field of view per target and camera for light frames of listed cameras."""
    return reports.image_scales(_t(spark, root, "catalog_frames"), _t(spark, root, "cameras"))


def file_location_updates(spark, root):
    """Each frame's location now and in the earlier catalog snapshot."""
    return reports.file_location_updates(_t(spark, root, "catalog_frames"),
                                         _t(spark, root, "catalog_previous"))


def snapshot_changes(spark, root):
    """Frames added, removed, moved or edited since the earlier snapshot."""
    return reports.snapshot_changes(_t(spark, root, "catalog_frames"),
                                    _t(spark, root, "catalog_previous"))


def equipment_usage_by_month(spark, root):
    """Frames and light-frame hours per camera, telescope and month."""
    return reports.equipment_usage_by_month(_t(spark, root, "catalog_frames"))


def integration_by_target_filter(spark, root):
    """Integration time, frames and nights per target and filter."""
    return reports.integration_by_target_filter(_t(spark, root, "catalog_frames"))


def calibration_coverage(spark, root):
    """Whether matching flats, darks and biases exist for each light group."""
    return reports.calibration_coverage(_t(spark, root, "catalog_frames"))


def catalog_integrity_report(spark, root):
    """One-row health summary of the catalog."""
    catalog = _t(spark, root, "catalog_frames")
    return reports.catalog_integrity_report(catalog, layout.repair_library_ids(catalog))


# ---- catalog store ---------------------------------------------------------

def load_catalog(spark, root):
    """The catalog, after checking that ids are present and unique."""
    return validate_catalog(_t(spark, root, "catalog_frames"))


def union_catalog(spark, root):
    """The catalog followed by the staged batch, aligned by column name."""
    catalog = _t(spark, root, "catalog_frames")
    staged = _t(spark, root, "staged_frames")
    return catalog.unionByName(staged, allowMissingColumns=True).select(*CATALOG_COLUMNS)


def read_stage(spark, root):
    """The latest staging snapshot."""
    return _t(spark, root, "staged_frames")


def write_stage(spark, root):
    """The staged batch written as a new staging snapshot and read back."""
    store = CatalogStore(spark, fresh_dir(spark, "write_stage"))
    return store.write_stage(_t(spark, root, "staged_frames"), "staged")


def append_stage_to_catalog(spark, root):
    """The catalog with the staged batch appended; fails whole on an id clash."""
    store = CatalogStore(spark, fresh_dir(spark, "append_stage"), _t(spark, root, "catalog_frames"))
    store.write_stage(_t(spark, root, "staged_frames"), "staged")
    store.append_stage("staged")
    return store.load_catalog()


# ---- ingest ----------------------------------------------------------------

def _ingest(spark, root) -> ing.IngestResult:
    store = CatalogStore(spark, fresh_dir(spark, "ingest"), _t(spark, root, "catalog_frames"))
    result = ing.run_ingest(store, _t(spark, root, "drop_files"), _t(spark, root, "cameras"),
                            _t(spark, root, "telescopes"), LIBRARY_ROOT)
    write_tables(spark, store.root, rejects=result.rejects, deletes=result.deletes,
                 moves=result.moves, stats=result.stats)
    return result


def ingest_drop_folder(spark, root):
    """Ingest of the drop folder into the catalog: the accepted files
    with their ids, drop locations and planned library locations.

    The store also gets the tables ``rejects``, ``deletes``, ``moves`` and ``stats``."""
    result = _ingest(spark, root)
    return result.staged.select("id", "orig_folder", "orig_file", "folder", "file", "md5sum",
                                "object", "obs_date", "frame_type", "filter", "exposure",
                                "camera", "telescope")


def ingest_stats(spark, root):
    """Counts of new, duplicate, bad and rejected drop files an ingest would report."""
    classified = ing.classify_candidates(
        _t(spark, root, "drop_files"), _t(spark, root, "catalog_frames"),
        _t(spark, root, "cameras"), _t(spark, root, "telescopes"), LIBRARY_ROOT)
    return ing.ingest_stats_from(classified)


# ---- time order, components, sketches, learned checks ---------------------

def observing_sessions(spark, root):
    """Each camera's frames split into sessions separated by idle gaps."""
    from skyledger.operators.sessions import observing_sessions as run
    return run(_t(spark, root, "catalog_frames"))


def nearest_calibration_frames(spark, root):
    """For each light frame, the nearest flat of the same camera and filter."""
    from skyledger.operators.sessions import nearest_calibration_frames as run
    return run(_t(spark, root, "catalog_frames"))


def copy_lineage_components(spark, root):
    """Families of catalog ids linked by content or by location across snapshots."""
    from skyledger.operators.components import copy_lineage_components as run
    return run(_t(spark, root, "catalog_frames"), _t(spark, root, "catalog_previous"))


def field_clusters(spark, root):
    """Solved light frames grouped into sky fields by chained proximity."""
    from skyledger.operators.components import field_clusters as run
    attached = sol.attach_solutions(_t(spark, root, "catalog_frames"),
                                    _t(spark, root, "solver_sidecars"))
    return run(sol.solutions_table(attached))


def approx_distinct_hashes(spark, root):
    """Estimated distinct contents per camera, from mergeable sketches."""
    from skyledger.operators.approx import approx_distinct_hashes as run
    return run(_t(spark, root, "catalog_frames"))


def approx_exposure_quantiles(spark, root):
    """Approximate median and 90th percentile of light exposure per camera and filter."""
    from skyledger.operators.approx import approx_exposure_quantiles as run
    return run(_t(spark, root, "catalog_frames"))


def approx_top_targets(spark, root):
    """The ten targets with the most usable frames."""
    from skyledger.operators.approx import approx_top_targets as run
    return run(_t(spark, root, "catalog_frames"))


def classify_frame_type(spark, root):
    """Predicted frame type of frames whose type is missing or held out."""
    from skyledger.operators.learn import classify_frame_type as run
    return run(_t(spark, root, "catalog_frames"))


def detect_outlier_frames(spark, root):
    """Outlier score of every frame against frames of its camera and type."""
    from skyledger.operators.learn import detect_outlier_frames as run
    return run(_t(spark, root, "catalog_frames"))


# ---- streams over the drop folder's listing --------------------------------

def _drop_stream(spark, root):
    from skyledger.streaming.drop_stream import drop_file_stream
    # A table is one file in the folder, or a folder of its own.
    path = table_path(root, "drop_files")
    if FileSystem(spark, path).list_files(path) not in ([], ["drop_files.parquet"]):
        return drop_file_stream(spark, path)
    return drop_file_stream(spark, root, glob="drop_files.parquet")


def target_exposure_stream(spark, root):
    """Running exposure per target and filter over the arriving drop files."""
    from skyledger.streaming.drop_stream import target_exposure_stream as run
    return run(_drop_stream(spark, root), _t(spark, root, "cameras"),
               _t(spark, root, "telescopes"), fresh_dir(spark, "target_exposure_stream"))


def late_arrivals_stream(spark, root):
    """Per arrival day, files that arrived more than a week after observation."""
    from skyledger.streaming.drop_stream import late_arrivals_stream as run
    return run(_drop_stream(spark, root), fresh_dir(spark, "late_arrivals_stream"))


def duplicate_arrivals_stream(spark, root):
    """Alerts for arriving files whose content was cataloged or seen before."""
    from skyledger.streaming.drop_stream import duplicate_arrivals_stream as run
    return run(_drop_stream(spark, root), _t(spark, root, "catalog_frames"),
               fresh_dir(spark, "duplicate_arrivals_stream"))


def ingest_drop_stream(spark, root):
    """Continuous ingest of the arriving drop files into the catalog."""
    from skyledger.streaming.drop_stream import ingest_drop_stream as run
    state = fresh_dir(spark, "ingest_drop_stream")
    store = CatalogStore(spark, f"{state}/store", _t(spark, root, "catalog_frames"))
    result = run(_drop_stream(spark, root), store, _t(spark, root, "cameras"),
                 _t(spark, root, "telescopes"), state, LIBRARY_ROOT)
    return result.accepted


# ---- reference SQL (DuckDB) for the jobs defined in this module ------------

CLEAN_FILTER_SQL = """
SELECT id, filter,
       CASE filter WHEN 'Red' THEN 'R' WHEN 'Green' THEN 'G' WHEN 'Blue' THEN 'B'
                   WHEN 'Lum' THEN 'L' WHEN 'Sii' THEN 'SII' WHEN 'Oiii' THEN 'OIII'
                   ELSE filter END AS clean
FROM catalog_frames
"""

SESSION_MONTH_SQL = """
SELECT id, strftime(obs_date - INTERVAL 12 HOUR, '%Y-%m') AS month FROM catalog_frames
"""

OBS_DAY_SQL = "SELECT id, CAST(obs_date AS DATE) AS day FROM catalog_frames"

PATH_TOKEN_SQL = """
SELECT id,
       CASE WHEN telescope IS NULL OR telescope = '' OR telescope = '<none>' THEN '_none_'
            ELSE telescope END AS tel_token,
       CASE WHEN filter IS NULL OR filter = '<none>' THEN '_none_' ELSE filter END AS filter_token
FROM catalog_frames
"""

LIBRARY_NAME_SQL = """
SELECT DISTINCT id, orig_file, printf('%06d', id) || '_' || orig_file AS name FROM staged_frames
"""

SIDECAR_PATH_SQL = """
SELECT id, folder,
       CASE WHEN contains(file, '.') THEN regexp_replace(file, '\\.[^.]*$', '.wcs')
            ELSE file || '.wcs' END AS sidecar
FROM catalog_frames
"""

SCAN_FILES_SQL = """
SELECT folder, file, length FROM drop_files
WHERE contains(file, '.fit') AND NOT starts_with(file, '.')
"""

SPLIT_BAD_FILES_SQL = """
SELECT folder, file, contains(file, 'BAD_') AS is_bad FROM drop_files
WHERE contains(file, '.fit') AND NOT starts_with(file, '.')
"""

ORDER_FILES_SQL = """
SELECT row_number() OVER (ORDER BY folder, file) AS pos, folder, file FROM drop_files
WHERE contains(file, '.fit') AND NOT starts_with(file, '.')
"""

CONTENT_HASH_SQL = "SELECT folder, file, md5(content) AS md5sum FROM drop_files"

_CATALOG_COLS = ("id, file, folder, object, obs_date, ra, dec, x, y, frame_type, filter, "
                 "focal_length, exposure, camera, telescope, md5sum, orig_folder, orig_file")

UNION_CATALOG_SQL = f"""
SELECT {_CATALOG_COLS}, duplicate, instances, purged, bad, file_not_found FROM catalog_frames
UNION ALL
SELECT {_CATALOG_COLS}, NULL, NULL, NULL, NULL, NULL FROM staged_frames
"""

APPEND_STAGE_TO_CATALOG_SQL = UNION_CATALOG_SQL

LOAD_CATALOG_SQL = f"""
SELECT {_CATALOG_COLS}, duplicate, instances, purged, bad, file_not_found FROM catalog_frames
"""

READ_STAGE_SQL = f"SELECT {_CATALOG_COLS} FROM staged_frames"

WRITE_STAGE_SQL = READ_STAGE_SQL

CATALOG_INTEGRITY_REPORT_SQL = f"""
WITH r AS ({layout.REPAIR_LIBRARY_IDS_SQL}),
h AS (SELECT md5sum, count(*) AS n FROM catalog_frames WHERE md5sum IS NOT NULL GROUP BY md5sum)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE md5sum IS NULL) AS null_md5,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM h WHERE n > 1) AS copy_rows,
       count(*) FILTER (WHERE file_not_found) AS not_found,
       count(*) FILTER (WHERE obs_date IS NULL) AS null_obs_date,
       count(*) FILTER (WHERE camera = '<unknown>') AS unknown_camera,
       count(*) FILTER (WHERE telescope = '<unknown>') AS unknown_telescope,
       (SELECT count(*) FROM r WHERE status = 'rename') AS bad_prefix,
       (SELECT count(*) FROM r WHERE status = 'no_prefix') AS no_prefix
FROM catalog_frames
"""


# ---- maintenance reports ----------------------------------------------------

def assemble_processing_sets(spark, root):
    """The light frames and fitting calibration frames of each stacking session."""
    return processing_sets.assemble_processing_sets(_t(spark, root, "catalog_frames"))


def verify_library_files(spark, root):
    """Each library file compared with the catalog's hashes: damaged, misplaced or unknown."""
    return bak.verify_library_files(_t(spark, root, "library_files"),
                                    _t(spark, root, "catalog_frames"),
                                    _t(spark, root, "backup_frames"))


def reconcile_backup(spark, root):
    """Content that catalog and backup share, or that only one of them has."""
    return bak.reconcile_backup(_t(spark, root, "catalog_frames"), _t(spark, root, "backup_frames"))


def restore_copy_collisions(spark, root):
    """Restore actions whose backup file is the source of more than one copy."""
    return bak.restore_copy_collisions(integrity.restore_from_backup(
        _t(spark, root, "catalog_frames"), _t(spark, root, "backup_frames")))


def drop_folder_audit(spark, root):
    """What an ingest would do with each drop file, and why."""
    return ing.drop_folder_audit(_t(spark, root, "drop_files"), _t(spark, root, "catalog_frames"),
                                 _t(spark, root, "cameras"), _t(spark, root, "telescopes"),
                                 LIBRARY_ROOT)


def plan_bad_file_deletes(spark, root):
    """Bad-named drop files to delete, written as table ``deletes`` (no file is deleted)."""
    return stored(srcfiles.bad_file_deletes(_t(spark, root, "drop_files")),
                  "plan_bad_file_deletes")


def sky_depth_map(spark, root):
    """Exposure of each part of the sky through each filter, over all targets."""
    catalog = _t(spark, root, "catalog_frames")
    attached = sol.attach_solutions(catalog, _t(spark, root, "solver_sidecars"))
    return sky.sky_depth_map(catalog, sol.solutions_table(attached))


def pixel_copies(spark, root):
    """Drop and library files that hold the same picture, even behind edited headers."""
    sources = {"drop": "drop_files", "library": "library_files"}
    drop, library = (_t(spark, root, table).select(F.lit(name).alias("source"), "folder", "file", "content")
                     for name, table in sources.items())
    return pixels.pixel_copies(drop.unionByName(library))


def frame_pixel_statistics(spark, root):
    """Brightness of every incoming image, measured from its pixels."""
    return pixels.frame_pixel_statistics(_t(spark, root, "drop_files"))


def suggest_target_names(spark, root):
    """Light frames whose target name is missing or unlike the rest of their sky field."""
    return target_names.suggest_target_names(_t(spark, root, "catalog_frames"),
                                             field_clusters(spark, root))


def stale_duplicate_flags(spark, root):
    """Frames whose stored duplicate flags disagree with their hashes."""
    return dedup.stale_duplicate_flags(_t(spark, root, "catalog_frames"))


def stale_equipment_names(spark, root):
    """Frames whose stored camera or telescope name the lists no longer give."""
    return equipment.stale_equipment_names(_t(spark, root, "catalog_frames"),
                                           _t(spark, root, "cameras"),
                                           _t(spark, root, "telescopes"))
