-- The faculties, as a list of values.
'ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM'
