"""Publishers that write boards as tables, JSON messages, a text report or a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.boards import (
    GLOBAL_BOARDS_SCHEMA,
    LANGUAGE_BOARDS_SCHEMA,
    union_boards,
)
from tagtide.operators.display import (
    explode_ranks,
    fill_board_ranks,
    global_board_ranks,
    last_tagged_windows,
)
from tagtide.operators.frames import union_all
from tagtide.operators.messages import (
    MESSAGES_SCHEMA,
    REPORT_SCHEMA,
    build_global_messages,
    build_language_messages,
    build_language_report,
)
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable, KeyedTable
from tagtide.storage.folders import Folder
from tagtide.streaming.slides import Publisher, SlideBatch, publish_all

DASHBOARD_SCHEMA = "lang string, lang_name string, as_of timestamp_ntz, rank int, tag string, cnt bigint"


class TablePublisher(Publisher):
    """Base class for publishers that write to a single table."""

    def __init__(self, table: BatchTable) -> None:
        self.table = table

    def append_in_order(
        self, slides: SlideBatch, df: DataFrame, *sort_cols: str
    ) -> None:
        """Append rows so that reading the files in name order yields ascending `window_end`."""
        self.table.append(slides.in_order(df, *sort_cols), slides.batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class GlobalBoardPublisher(TablePublisher):
    """Writes the `global_boards` table."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(BatchTable(folder / "global_boards", GLOBAL_BOARDS_SCHEMA))

    def publish(self, slides: SlideBatch) -> None:
        self.append_in_order(slides, slides.boards(), "rank")


class LanguageBoardPublisher(TablePublisher):
    """Writes the `language_boards` table."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(BatchTable(folder / "language_boards", LANGUAGE_BOARDS_SCHEMA))

    def publish(self, slides: SlideBatch) -> None:
        self.append_in_order(slides, slides.boards(["lang"]), "lang", "rank")


class CombinedBoardPublisher(Publisher):
    """Writes the `global_boards` and `language_boards` tables and reads back their union."""

    def __init__(self, folder: Folder) -> None:
        self.parts = GlobalBoardPublisher(folder), LanguageBoardPublisher(folder)

    def publish(self, slides: SlideBatch) -> None:
        publish_all(self.parts, slides)

    def read(self) -> DataFrame:
        return union_boards(*(publisher.read() for publisher in self.parts))


class GlobalMessagePublisher(TablePublisher):
    """Writes each slide's global board as a JSON line to `global_messages`, even if empty."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(
            BatchTable(folder / "global_messages", MESSAGES_SCHEMA, "json")
        )

    def publish(self, slides: SlideBatch) -> None:
        self.append_in_order(
            slides, build_global_messages(slides.boards(), slides.ends())
        )


class LanguageMessagePublisher(TablePublisher):
    """Writes each slide's language boards as one JSON line to `language_messages`, even if none."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(
            BatchTable(folder / "language_messages", MESSAGES_SCHEMA, "json")
        )

    def publish(self, slides: SlideBatch) -> None:
        self.append_in_order(
            slides, build_language_messages(slides.boards(["lang"]), slides.ends())
        )


class TextReportPublisher(TablePublisher):
    """Writes rows to `report` and UTF-8 text to `report_text`, two lines per language board."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(BatchTable(folder / "report", REPORT_SCHEMA))
        self.text = BatchTable(folder / "report_text", "value string", "text")

    def publish(self, slides: SlideBatch) -> None:
        self.table.append(
            build_language_report(slides.boards(["lang"])), slides.batch_id
        )
        sorted_report = slides.in_order(self.table.read_batch(slides.batch_id), "lang")
        lines = F.concat_ws("\n", "heading", "entries").alias("value")
        self.text.append(sorted_report.select(lines), slides.batch_id)


class DashboardPublisher(TablePublisher):
    """Upserts `dashboard`, with one row per rank for the global board and each displayed language.

    Every update replaces the global board. Each language retains its latest non-empty board.
    """

    _BEFORE_ALL_BATCHES = -1

    def __init__(
        self,
        folder: Folder,
        displayed_languages: DataFrame,
        spec: BoardSpec = DEFAULT_SPEC,
    ) -> None:
        super().__init__(
            KeyedTable(folder / "dashboard", DASHBOARD_SCHEMA, ["lang", "rank"])
        )
        self.displayed = displayed_languages
        global_board = folder.spark.range(1)
        rank_slots = explode_ranks(
            union_all([displayed_languages, global_board]), spec.size
        )
        self.table.upsert(
            union_all([self.table.empty(), rank_slots]), self._BEFORE_ALL_BATCHES
        )

    def publish(self, slides: SlideBatch) -> None:
        panes = slides.panes
        as_of = slides.timeline.last_end
        spec = slides.spec
        latest_windows = self.displayed.join(
            last_tagged_windows(panes, as_of, spec), "lang"
        )
        updates = [
            global_board_ranks(panes, as_of, spec),
            fill_board_ranks(latest_windows, panes, ["lang"], spec),
        ]
        self.table.upsert(union_all(updates), slides.batch_id)
