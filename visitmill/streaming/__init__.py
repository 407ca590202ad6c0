"""Structured Streaming jobs.

Each job has two entry points. One takes a stream of sessions from any source and returns a writer, to be started with
the trigger of your choice. The ``stream_*`` entry point takes the data folder, processes all available data and returns
the output table. Both checkpoint to ``out_dir`` and resume from it. No job uses a watermark, because late-arriving
sessions must never be dropped.
"""
