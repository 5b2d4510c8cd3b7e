"""Track readers of folder-based topics so the writer can retain batches for stopped readers."""

from hashlib import sha256
from urllib.parse import quote, unquote

from tidemart.storage import Location


class TopicReaderRegistry:
    """Stores checkpoint paths, one file per topic and reader. A reader is tracked while its checkpoint exists."""

    def __init__(self, root: Location):
        self._root = root

    def add(self, topic: str, checkpoint: str) -> None:
        checkpoint_uri = Location(self._root.spark, checkpoint).qualified()
        entry = (
            self._root
            / f"topic={quote(topic, safe='')}/{sha256(checkpoint_uri.encode()).hexdigest()}"
        )
        if not entry.exists():
            entry.create_text(checkpoint_uri)

    def clocks(self) -> list[tuple[str, float]]:
        """Return each reader's topic and last commit time (registration time if none), in epoch seconds."""
        reader_activity = []
        for folder in self._root.names():
            for name in (self._root / folder).names():
                entry = self._root / f"{folder}/{name}"
                checkpoint = Location(self._root.spark, entry.read_text())
                if checkpoint.exists():
                    committed_ids = [
                        int(batch_id)
                        for batch_id in (checkpoint / "commits").names()
                        if batch_id.isdecimal()
                    ]
                    activity_file = (
                        checkpoint / f"commits/{max(committed_ids)}"
                        if committed_ids
                        else entry
                    )
                    reader_activity.append(
                        (
                            unquote(folder.removeprefix("topic=")),
                            activity_file.modified(),
                        )
                    )
        return reader_activity
