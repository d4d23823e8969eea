"""Two small delivered CSV files used by several tests.

All names, agencies and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

HEADER = (
    "fiscal_year,agency_name,last_name,first_name,mid_init,agency_start_date,work_location_boro,"
    "title_description,leave_status,base_salary,pay_basis,regular_hours,regular_gross_paid,ot_hours,"
    "total_ot_paid,total_other_pay"
)

FILE_A_LINES = [
    '2020,POLICE DEPT,DOE,ALEX,A,01/15/2010,MANHATTAN,OFFICER,ACTIVE,"$80,000.00",per Annum,2080,$79000.00,100,$5000.00,$1000.00',
    '2020, police dept ,DOE,ALEX,B,01/15/2010,BRONX,OFFICER,ACTIVE,"$82,000.00",per Annum,2080,$81000.00,120,$6000.00,$1000.00',
    "2021,POLICE DEPT,DOE,ALEX,B,01/15/2010,BRONX,OFFICER,ON LEAVE,$85000.00,per Annum,2080,$84000.00,0,,",
    "2020,CHILDREN'S SVCS/HQ,ROE,SAM,,3/5/2015,QUEENS,AIDE,ACTIVE,$20.005,per Hour,1000,$20000.00,10,$300.00,$-50.00",
    "2020,FIRE DEPT,,KIM,,06/01/2012,QUEENS,CLERK,ACTIVE,$40000.00,per Annum,1820,$40000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,POE,LEE,,,QUEENS,CLERK,ACTIVE,$41000.00,per Annum,1820,$41000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,POE,LEE,,,QUEENS,CLERK,ACTIVE,$42000.00,per Annum,1820,$42000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,MOE,PAT,,06/01/2012,,CLERK,ACTIVE,$43000.00,per Annum,1820,$43000.00,0,$0.00,$0.00",
    '2020,FIRE DEPT,LOE,JO,,06/01/2012,"",CLERK,ACTIVE,$44000.00,per Annum,1820,$44000.00,0,$0.00,$0.00',
    "2020,,KOE,MAX,,06/01/2012,QUEENS,CLERK,ACTIVE,$45000.00,per Annum,1820,$45000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,VOE,RAY,,07/04/1999,BRONX,CHIEF,ACTIVE,$600000.00,per Annum,2080,$590000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,NOE,ASH,,06/01/2012,BRONX,CLERK,CEASED,$-100.00,per Annum,0,-$100.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,ZOE,KAI,,06/01/2012,BRONX,CLERK,ACTIVE,$0.00,per Annum,0,,0,$0.00,$0.00",
    "2020,FIRE DEPT,YOE,REN,,06/01/2012,BRONX, ,ACTIVE,$46000.00,per Annum,1820,$46000.00,0,$0.00,$0.00",
]

FILE_B_LINES = [
    "2020,POLICE DEPT,DOE,ALEX,C,01/15/2010,QUEENS,OFFICER,CEASED,$90000.00,per Day,2080,$89000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,POE,LEE,,,QUEENS,CLERK,ACTIVE,$42000.00,per Annum,1820,$42000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,MOE,PAT,,06/01/2012,BRONX,CLERK,ACTIVE,$43000.00,per Annum,1820,$43000.00,0,$0.00,$0.00",
    "2020,FIRE DEPT,ZOE,KAI,,06/01/2012,BRONX,CLERK,ACTIVE,$30000.00,per Annum,1820,$30000.00,0,$0.00,$0.00",
    "2022,PARKS,BOE,LOU,,02/02/2022,QUEENS,AIDE,ACTIVE,$35000.00,per Annum,1820,$35000.00,5,$150.00,$0.00",
]


def body(lines: list[str], newline: str = "\n") -> str:
    return newline.join([HEADER, *lines]) + newline


FILE_A = ("file_a.csv", dt.datetime(2025, 1, 1, 8, 0), body(FILE_A_LINES))
FILE_B = ("file_b.csv", dt.datetime(2025, 1, 2, 8, 0), body(FILE_B_LINES))


def drops(spark, *files):
    from paystar.schemas import DROPS_SCHEMA

    return spark.createDataFrame(list(files), DROPS_SCHEMA)
