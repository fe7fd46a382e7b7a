"""Flatten nested documents into rows. To load a new table, declare it and add a shredder."""

from fieldhouse.shredding import leagues, players, pricing, rosters, schedules

SHREDDERS = {
    shredder.table: shredder
    for module in (players, leagues, rosters, schedules, pricing)
    for shredder in module.SHREDDERS
}
