"""Reduce per-task overhead in Python workers that run thousands of millisecond-scale tasks.

Workers are reused, so this also affects the application's other Python tasks, but not their results.
"""

import gc
import socket
from functools import cache


def prepare_for_short_task() -> None:
    """Acknowledge the task command immediately, as TCP delayed ACK can stall input for 40 ms."""
    for connection in _init_worker_connections():
        if hasattr(socket, "TCP_QUICKACK") and connection.fileno() >= 0:
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


@cache
def _init_worker_connections() -> list[socket.socket]:
    """Enable ``TCP_NODELAY`` and freeze existing objects once per worker; return its TCP sockets.

    Spark runs a full garbage collection after every task. Frozen objects, including imported
    modules, are excluded from it, so reference cycles among them persist until the worker exits.
    """
    gc.collect()
    connections = [
        obj for obj in gc.get_objects() if type(obj) is socket.socket and _is_tcp(obj)
    ]
    for connection in connections:
        connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
    gc.freeze()
    return connections


def _is_tcp(connection: socket.socket) -> bool:
    is_ip_socket = connection.family in (socket.AF_INET, socket.AF_INET6)
    return (
        is_ip_socket
        and connection.type == socket.SOCK_STREAM
        and connection.fileno() >= 0
    )
