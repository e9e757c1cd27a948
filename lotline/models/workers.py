"""Reduce per-task overhead in Python workers, which adds up over the thousands of passes needed to fit a model."""

import gc
import os
import socket
import stat
from contextlib import suppress
from functools import cache

# The socket to the executor is among the first file descriptors a worker opens.
_DESCRIPTORS = range(3, 16)


def disable_tcp_delays() -> None:
    """Disable delayed TCP ACKs on the worker's sockets. Call this in a task, before and after reading a block.

    The executor buffers the end of a task's input until the worker has acknowledged the rest, and Linux delays that
    ACK by 40 ms. That is longer than most passes take, so TCP_QUICKACK is set to send it immediately.
    """
    for sock in _get_nodelay_sockets():
        with suppress(OSError):
            sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


@cache
def _get_nodelay_sockets() -> list[socket.socket]:
    """Set TCP_NODELAY on this process's TCP sockets and return them. The list is empty without TCP_QUICKACK support."""
    # Workers run garbage collection after every task. Freeze once so that it skips objects from imported modules.
    gc.freeze()
    sockets = []
    for descriptor in (
        list(filter(_is_socket, _DESCRIPTORS))
        if hasattr(socket, "TCP_QUICKACK")
        else ()
    ):
        sock = socket.socket(fileno=os.dup(descriptor))
        try:
            sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            sockets.append(sock)
        except OSError:
            sock.close()
    return sockets


def _is_socket(descriptor: int) -> bool:
    try:
        return stat.S_ISSOCK(os.fstat(descriptor).st_mode)
    except OSError:
        return False
