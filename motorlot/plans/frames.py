"""The listing view and the analysis frames every report starts from.

They come from a stored warehouse state if its folder is given. Otherwise the
view is rebuilt from the whole snapshot history in one pass, which gives the
rows that the first load followed by every daily load would. Either way only
the columns that a report asks for are read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import cleaning
from motorlot.operators.warehouse import VIEW_COLUMNS, listing_view, rebuild_view
from motorlot.plans.warehouse import latest_state
from motorlot.session import ensure_checkpoint_dir
from motorlot.sources import tables


@dataclass
class AnalysisFrames:
    clean: DataFrame
    capped: DataFrame
    modelled: DataFrame
    as_of: _dt.date


def listing_source(
    spark: SparkSession, root: str, columns: list[str] = VIEW_COLUMNS, state_root: str | None = None
) -> tuple[DataFrame, _dt.date]:
    """``columns`` of the listing view and the date of its last snapshot.

    With ``state_root`` they are read from the newest state that the daily
    loads completed there, else rebuilt from the snapshots in ``root``.
    """
    ensure_checkpoint_dir(spark)
    if state_root:
        state, last = latest_state(spark, state_root)
        return listing_view(state.fact, state.classes, state.bodies).select(*columns), last
    listings = tables.listings(spark, root)
    first, last = listings.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    return rebuild_view(listings, tables.bodies(spark, root), first, last, columns), last


def frames_of(view: DataFrame, cities: DataFrame, as_of: _dt.date, columns: list[str] = cleaning.CLEAN_COLUMNS) -> AnalysisFrames:
    """Clean, capped and modelled listings of a view; ages are counted as of ``as_of``."""
    clean = cleaning.clean_listings(view, cities, as_of, columns)
    capped = cleaning.cap_price(clean)
    return AnalysisFrames(clean=clean, capped=capped, modelled=cleaning.drop_new_car_noise(capped), as_of=as_of)


def analysis_frames(
    spark: SparkSession, root: str, columns: list[str] = cleaning.CLEAN_COLUMNS, state_root: str | None = None
) -> AnalysisFrames:
    """The frames with ``columns`` and those that the filters between them need."""
    columns = [c for c in cleaning.CLEAN_COLUMNS if c in columns or c in cleaning.FILTER_COLUMNS]
    view, last = listing_source(spark, root, cleaning.view_columns(columns), state_root)
    return frames_of(view, tables.cities(spark, root), last, columns)
