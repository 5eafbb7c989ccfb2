SELECT * FROM tenancy_landing
