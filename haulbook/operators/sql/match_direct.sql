SELECT record_id, tank_id, tank_key, net_barrels FROM ${direct_batch}
