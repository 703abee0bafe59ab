"""A short synthetic flight spanning midnight on New Year's Eve, with hand-computed outputs."""

from skysweep.schemas import PACKET_FIELDS
from tests.support.rows import (
    NEW_YEAR_EPOCH_SEC,
    device,
    device_document,
    heartbeat,
    message,
    packet,
    position,
)

PACKETS = [
    packet() | dict(zip(PACKET_FIELDS, values))
    for values in [
        (NEW_YEAR_EPOCH_SEC - 2, "BB", 2437000, -70, None, None, None, None),
        (NEW_YEAR_EPOCH_SEC - 1, "AA", 2412000, -60, 0.5, -0.25, 10.0, None),
        (NEW_YEAR_EPOCH_SEC - 1, "AA", 2412000, -40, None, None, None, 90.0),
        (NEW_YEAR_EPOCH_SEC, "CC", 2484000, -80, None, None, 12.5, None),
        (NEW_YEAR_EPOCH_SEC + 3, "AA", 5180000, None, 0.0, 0.0, 0.0, 0.0),
        (NEW_YEAR_EPOCH_SEC + 3, "BB", 2437000, -65, None, None, None, None),
        (None, "AA", 2412000, -10, 0.75, 0.75, 1.0, 1.0),
        (NEW_YEAR_EPOCH_SEC + 4, None, 2412000, -10, 0.75, 0.75, 1.0, 1.0),
    ]
]

DEVICES = [
    device("AA", device_document(ssid="Old")),
    device("AA", device_document(ssid="Cafe, Main")),
    device("BB", device_document(ssid="Lab")),
    device("BB", b"{broken"),
]

EXPECTED_REPORT = (
    "Date,Time,Latitude,Longitude,Altitude,Heading,NaN [BB]  @ CH6 (2437.0MHz),"
    '"Cafe, Main [AA]  @ CH1 (2412.0MHz)",NaN [CC]  @ CHNaN (2484.0MHz),'
    '"Cafe, Main [AA]  @ CH36 (5180.0MHz)"\n'
    "2023-12-31,23:59:58,,,,,-70.0,,,\n"
    "2023-12-31,23:59:59,30.0,-15.0,10.0,90.0,,-40.0,,\n"
    "2024-01-01,00:00:00,30.0,-15.0,12.5,90.0,,,-80.0,\n"
    "2024-01-01,00:00:03,0.0,0.0,0.0,0.0,-65.0,,,\n"
)

_MIDNIGHT_MS = NEW_YEAR_EPOCH_SEC * 1000

MESSAGES = [
    position(_MIDNIGHT_MS - 2000, vx=900, vy=900),
    heartbeat(_MIDNIGHT_MS - 1500),
    position(_MIDNIGHT_MS - 100, lat=377749000, lon=-1224194000, relative_alt=12250)
    | {"vx": 300, "vy": 400, "hdg": 9000},
    message("ATTITUDE", _MIDNIGHT_MS - 50),
    position(_MIDNIGHT_MS, lat=-338688000, lon=1512093000, relative_alt=-40)
    | {"vx": -600, "vy": 800, "hdg": 65535},
    position(_MIDNIGHT_MS + 200, lat=None, vx=900, vy=900),
    position(_MIDNIGHT_MS + 400, lat=0, lon=0, relative_alt=150, hdg=35999),
]

SENTENCES = (
    "$GPGGA,235959,37.77490,N,122.41940,W,1,08,0.9,12.2,M,0.0,M,,*51\r\n"
    "$GPRMC,235959,A,37.77490,N,122.41940,W,2.4,90.0,311223,,,A*5C\r\n"
    "$GPGGA,000000,33.86880,S,151.20930,E,1,08,0.9,-0.0,M,0.0,M,,*40\r\n"
    "$GPRMC,000000,A,33.86880,S,151.20930,E,6.7,0.0,010124,,,A*69\r\n"
    "$GPGGA,000000,0.00000,N,0.00000,E,1,08,0.9,0.1,M,0.0,M,,*42\r\n"
    "$GPRMC,000000,A,0.00000,N,0.00000,E,5.0,360.0,010124,,,A*46\r\n"
)
