"""File-based streaming sources that tests write change files to, one batch at a time."""

import pytest

from wakeline.runtime import as_schema
from wakeline.streaming.feeds import read_change_files


class Feeds:
    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def stream(self, name, schema):
        (self._folder / name).mkdir()
        return read_change_files(
            self._spark, str(self._folder / name), as_schema(schema)
        )

    def run(self, job, **batches):
        """Append each batch to its named feed, then run the job from its checkpoint on all available data."""
        for name, batch_df in batches.items():
            batch_df.write.mode("append").parquet(str(self._folder / name))
        checkpoint_dir = str(self._folder / "checkpoint")
        job.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()

    def repeat_last_batch(self, job):
        """Rerun the last batch, simulating a crash between writing it and committing it to the checkpoint."""
        commits_dir = self._folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.run(job)


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, tmp_path)
