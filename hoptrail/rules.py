"""Rules for matching traces and messages."""

from dataclasses import dataclass, replace
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Matching configuration. Join windows are symmetric, inclusive and based on broker timestamps.

    Attributes:
        header: The message header that carries the correlation id.
        topic_pattern: Regex that must match a message's full topic name. The default excludes
            internal topics, such as the trace topics themselves.
        topic: A single topic to subscribe to instead of the pattern.
        send_limit: Maximum time difference between a SEND and its message.
        ack_limit: Maximum time difference between an ACK and its SEND-message pair.
        consume_limit: Maximum time difference between a CONSUME and its SEND-message pair.
        commit_expiry: Streaming state TTL for a read awaiting its commit. ``None`` or zero disables expiry.
        lateness: How late a streaming row may arrive and still be matched. With ``None``, no
            matches are lost, but join state is never evicted.
    """

    header: str = "correlation_id"
    topic_pattern: str = "[a-zA-Z0-9].*"
    topic: str | None = None
    send_limit: timedelta = timedelta(minutes=5)
    ack_limit: timedelta = timedelta(minutes=2)
    consume_limit: timedelta = timedelta(days=1)
    commit_expiry: timedelta | None = None
    lateness: timedelta | None = None

    def for_all_topics(self) -> "Rules":
        """Return a copy of these rules for reports that cover all topics, including internal ones."""
        return replace(self, topic_pattern=".*", topic=None)


DEFAULT_RULES = Rules()
