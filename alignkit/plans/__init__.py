"""Jobs: compositions of operators over one data folder, as run by a data team.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  Jobs that must persist a table write it under the cluster's shared
checkpoint folder (see ``alignkit.session``) and return the table read back.
"""
